"""Entry point for ``python -m marketgauge`` and for ``spark-submit``."""

from marketgauge.cli import main

if __name__ == "__main__":
    main()
