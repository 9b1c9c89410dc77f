"""Entry point for `python -m pricewright` and `spark-submit pricewright/__main__.py`."""

from pricewright.cli import main

main()
