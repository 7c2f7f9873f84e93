"""Entry point for ``python -m reviewdesk`` and for ``spark-submit``."""

from reviewdesk.cli import main

if __name__ == "__main__":
    main()
