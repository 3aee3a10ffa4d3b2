"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each file is one complete query over views named like the input tables.
``{flat_spins}``, ``{distinct_three_reel}`` and ``{log_messages}`` expand to shared subqueries, ``{par_from_counts}``
and ``{par_exact_...}`` to the PAR-sheet steps over a ``counts`` CTE; a query that defines
``paytable_scaled`` prices its sheet with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _raw(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def load(name: str) -> str:
    text = _raw(name)
    if "{similar_items}" in text:
        text = text.replace("{similar_items}", _raw("similar_items"))
    if "{log_messages}" in text:
        text = text.replace("{log_messages}", _raw("log_messages"))
    if "{distinct_three_reel}" in text:
        text = text.replace("{distinct_three_reel}", _raw("distinct_three_reel_spins"))
    if "{flat_spins}" in text:
        text = text.replace("{flat_spins}", _raw("flat_spins_subquery"))
    if "{par_from_counts}" in text:
        text = text.replace("{par_from_counts}", _raw("par_from_counts"))
    if "{par_exact_dataset}" in text:
        text = text.replace("{par_exact_dataset}", _exact("dataset"))
    if "{par_exact_dataset_day}" in text:
        text = text.replace("{par_exact_dataset_day}", _exact("dataset, day"))
    if "{paytable}" in text:
        text = text.replace("{paytable}", "paytable_scaled" if "paytable_scaled AS" in text else "paytable")
    return text


def _exact(keys: str) -> str:
    joins = " AND ".join(f"a.{k.strip()} = g.{k.strip()}" for k in keys.split(","))
    return _raw("par_exact_from_counts").replace("{group_keys}", keys).replace("{join_keys}", joins)
