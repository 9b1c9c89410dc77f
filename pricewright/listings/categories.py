"""Product categories: standard keyword rules and the label encoding for models and requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from pricewright.functions.literals import sql_string_array
from pricewright.operators.frames import create_local_dataframe
from pricewright.operators.keywords import KeywordClassifier
from pricewright.sources.tables import RULE_SCHEMA

OTHER_CATEGORY = "Other Electronics"

# The standard electronics categories in order of precedence, each with its keywords.
STANDARD_KEYWORDS = {
    "Laptops": (
        "laptop",
        "notebook",
        "2-in-1 laptop",
        "chromebook",
        "macbook",
        "ultrabook",
    ),
    "Phones": ("smartphone", "mobile phone", "cell phone", "phone"),
    "TV & Display": (
        "television",
        "tv",
        "monitor",
        "display",
        "projector",
        "hdtv",
        "4k tv",
        "smart tv",
        "oled",
        "qled",
    ),
    "Cameras": (
        "camera",
        "camcorder",
        "dslr",
        "mirrorless",
        "gopro",
        "photo",
        "360 camera",
        "action camera",
    ),
    "Speakers": (
        "speaker",
        "stereo",
        "home theater",
        "soundbar",
        "subwoofer",
        "home audio",
        "bluetooth speaker",
        "av receiver",
    ),
    "Headphones": ("headphone", "earbud", "earphone", "headset", "in-ear", "over-ear"),
    "Chargers & Cables": (
        "cable",
        "charger",
        "adapter",
        "usb",
        "hdmi",
        "power adapter",
        "charging",
        "surge protector",
        "power strip",
        "ac/dc",
    ),
    "Storage": (
        "storage",
        "hard drive",
        "ssd",
        "memory card",
        "flash drive",
        "usb drive",
        "hdd",
        "microsd",
        "external drive",
        "nas",
    ),
    "Networking": (
        "router",
        "network",
        "wifi",
        "wireless",
        "modem",
        "access point",
        "ethernet",
        "switch",
        "range extender",
    ),
    "Gaming": (
        "gaming",
        "game console",
        "xbox",
        "playstation",
        "nintendo",
        "controller",
        "game",
    ),
    "Power & Batteries": (
        "battery",
        "batteries",
        "power bank",
        "ups",
        "uninterruptible",
    ),
    "Printers & Scanners": (
        "printer",
        "scanner",
        "inkjet",
        "laser printer",
        "multifunction",
    ),
    "Wearables": (
        "smartwatch",
        "fitness tracker",
        "wearable",
        "smart watch",
        "activity tracker",
    ),
    "Smart Home": (
        "smart home",
        "smart speaker",
        "alexa",
        "echo",
        "google home",
        "smart plug",
        "smart bulb",
        "security camera",
        "doorbell",
    ),
}


def standard_rules(spark: SparkSession) -> DataFrame:
    """Build the default rule table from `STANDARD_KEYWORDS`."""
    pairs = [
        (category, keyword)
        for category, keywords in STANDARD_KEYWORDS.items()
        for keyword in keywords
    ]
    return create_local_dataframe(
        spark,
        [(priority, *pair) for priority, pair in enumerate(pairs, 1)],
        RULE_SCHEMA,
    )


def category_classifier(rules: DataFrame) -> KeywordClassifier:
    """Build a keyword classifier for the retailer-provided `categories` column."""
    return KeywordClassifier(rules, text="categories", default=OTHER_CATEGORY)


@dataclass(frozen=True)
class CategoryMenu:
    """Label encoding for the categories of clean listings, sorted by code point.

    Models identify a category by its zero-based code, and requests by its one-based
    option number.
    """

    categories: tuple[str, ...]

    @classmethod
    def of(cls, clean_df: DataFrame) -> CategoryMenu:
        """Collect a classified table's distinct categories: at most the rule labels plus the default."""
        category_rows = clean_df.select("category").distinct().collect()
        return cls(tuple(sorted(row.category for row in category_rows)))

    def code(self, category: str) -> Column:
        """Return the code for a category, or null if the category is unknown."""
        return expr(
            f"int(nullif(array_position({sql_string_array(self.categories)}, {category}), 0) - 1)"
        )

    def code_of_number(self, option_number: str) -> Column:
        """Convert a one-based option number to a code, capped at the last category."""
        size = len(self.categories)
        return expr(
            f"IF({option_number} >= 1 AND {size} > 0, int(least({option_number}, {size}) - 1), NULL)"
        )

    def category(self, code: str) -> Column:
        """Return the category name for a code."""
        return expr(f"get({sql_string_array(self.categories)}, {code})")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table with one row per category."""
        rows = [(name, code + 1, code) for code, name in enumerate(self.categories)]
        return create_local_dataframe(
            spark, rows, "category STRING, option_number INT, category_encoded INT"
        )
