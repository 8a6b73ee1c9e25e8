"""Entry point for ``python -m postweir``."""

from postweir.cli import main

main()
