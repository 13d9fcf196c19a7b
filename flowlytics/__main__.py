"""Entry point for ``python -m flowlytics`` and spark-submit."""

from flowlytics.cli import main

if __name__ == "__main__":
    main()
