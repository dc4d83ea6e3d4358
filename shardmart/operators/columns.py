"""Column selection by name pattern, as the wide shard rows are split up.

The wide table is cut into entity tables by column name: every column whose
lower-cased name contains one of the entity's tokens, in source order, plus
named extras.  This is a projection only; Catalyst prunes the rest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def columns_by_substring(columns: Sequence[str], tokens: Sequence[str],
                         extra: Sequence[str] = ()) -> list[str]:
    """Names containing any token (case-insensitive) plus ``extra``, in source order."""
    lowered = [t.lower() for t in tokens]
    wanted = set(extra)
    return [c for c in columns if c in wanted or any(t in c.lower() for t in lowered)]


def select_by_substring(df: DataFrame, tokens: Sequence[str], extra: Sequence[str] = (),
                        rename: Mapping[str, str] | None = None) -> DataFrame:
    """Project the matching columns, optionally renaming them (e.g. stripping a prefix)."""
    out = df.select(*columns_by_substring(df.columns, tokens, extra))
    return out.withColumnsRenamed(dict(rename)) if rename else out


def strip_prefix(columns: Sequence[str], prefix: str) -> dict[str, str]:
    """Rename map that drops ``prefix`` from the columns that carry it."""
    return {c: c[len(prefix):] for c in columns if c.startswith(prefix)}
