"""CLI entry point for `python -m hustings` and `spark-submit hustings/__main__.py`."""

from hustings.cli import main

if __name__ == "__main__":
    main()
