"""CLI entry point for ``python -m riskflow.llm``."""

from riskflow.llm.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
