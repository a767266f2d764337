"""Entry point for ``python -m offerline`` and ``spark-submit``."""

from offerline.cli import main

if __name__ == "__main__":
    main()
