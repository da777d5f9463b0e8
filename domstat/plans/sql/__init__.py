"""DuckDB statements stating what the named queries return.

Each file computes one query over the raw registry tables registered as
views under their own names; ``houses`` in a statement is the cleaned
building table of ``clean_house_rows.sql``. They serve as independent
checks of the Spark queries.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """Complete DuckDB text of one query, with the cleaned table inlined."""
    body = (_HERE / f"{name}.sql").read_text()
    if name == "clean_house_rows":
        return body
    clean = (_HERE / "clean_house_rows.sql").read_text()
    if "houses" not in body.replace("house_rows", ""):
        return body
    stripped = body.lstrip()
    if stripped[:4].upper() == "WITH":
        return f"WITH houses AS (\n{clean}\n),\n{stripped[4:].lstrip()}"
    return f"WITH houses AS (\n{clean}\n)\n{body}"


def statements() -> dict:
    return {p.stem: statement(p.stem) for p in sorted(_HERE.glob("*.sql"))}
