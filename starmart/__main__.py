"""Entry point for ``python -m starmart`` and ``spark-submit starmart/__main__.py``."""

from starmart.cli import main

if __name__ == "__main__":
    main()
