"""DuckDB SQL that states some results of the plans independently, to test them against."""

from importlib.resources import files

_SQL_DIR = files("trackside.llm") / "sql"

NEAREST_VECTORS_SQL = (_SQL_DIR / "nearest_vectors.sql").read_text(encoding="utf-8")
UNIGRAM_SCORES_SQL = (_SQL_DIR / "unigram_scores.sql").read_text(encoding="utf-8")
