"""Entry point for ``python -m featureloom`` and ``spark-submit``."""

from featureloom.cli import main

if __name__ == "__main__":
    main()
