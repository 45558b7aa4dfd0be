"""Entry point for ``python -m tidymart`` and ``spark-submit``."""

from tidymart.cli import main

if __name__ == "__main__":
    main()
