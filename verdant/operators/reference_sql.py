"""Assembles the reference SQL (DuckDB) that states what each query returns.

The reference statements sit beside the operators as ``<query>.sql`` files.
Their first line names the shared preludes they build on (``-- uses: ...``):

* ``log``: the chain over ``activity_log`` (CTEs ``log_clean``, ``log_types``,
  ``log_statuses`` ...), run time ``AS_OF``;
* ``refresh``: both extracts through the chain and the merged histories ``mt`` / ``ms``;
* ``calendar``: ``calendar_days`` from 2020-01-01 to the end of the run year;
* ``daily``: the daily head counts.

Tables are referenced by their export names, registered as views. Statements about the member
journey read it, finished, as the table ``journey``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

from verdant.functions.rules import AS_OF, BALANCE_PAIRS, CALENDAR_START, HISTORY_AS_OF, NOISE_SUBJECTS, STATUS_RULES, TYPE_RULES

HERE = Path(__file__).parent


def _template(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def _values(rules) -> str:
    return ", ".join(f"({i}, '{pattern}', '{label}')" for i, (pattern, label) in enumerate(rules, start=1))


def _trial_columns(rows: str) -> str:
    return _template("trial_columns").format(rows=rows)


def chain_ctes(prefix: str, src: str, as_of) -> str:
    return _template("activity_chain").format(
        p=prefix,
        src=src,
        as_of=as_of.strftime("%Y-%m-%d %H:%M:%S"),
        type_rules=_values(TYPE_RULES),
        status_rules=_values(STATUS_RULES),
        noise=", ".join(f"'{s}'" for s in NOISE_SUBJECTS),
        trial_columns_of_types_base=_trial_columns(f"{prefix}_types_base"),
    )


def merge_ctes(m: str, h: str, b: str) -> str:
    return _template("merge_history").format(m=m, h=h, b=b)


def calendar_cte() -> str:
    end = f"{AS_OF.year + 1}-01-01"
    return (
        "calendar_days AS (SELECT CAST(range AS DATE) AS calendar_date "
        f"FROM range(DATE '{CALENDAR_START.isoformat()}', DATE '{end}', INTERVAL 1 DAY))"
    )


def prelude(kind: str) -> list[str]:
    if kind == "log":
        return [chain_ctes("log", "activity_log", AS_OF)]
    if kind == "refresh":
        return [
            chain_ctes("h", "activity_log", HISTORY_AS_OF),
            chain_ctes("b", "activity_update", AS_OF),
            merge_ctes("mt", "h_types", "b_types"),
            f"mt AS ({_trial_columns('mt_base')})",
            merge_ctes("ms", "h_statuses", "b_statuses"),
            "ms AS (SELECT * FROM ms_base)",
        ]
    if kind == "calendar":
        return [calendar_cte()]
    if kind == "daily":
        return [f"daily AS ({_template('daily_member_counts')})"]
    if kind == "balances":
        rows = ", ".join(f"('{b}', '{c}', '{p}')" for b, c, p in BALANCE_PAIRS)
        return [f"balance_pairs(balance, curr_activity_calc, prev_activity_calc) AS (VALUES {rows})"]
    raise ValueError(f"unknown prelude {kind}")


@cache
def reference_sql(query: str) -> str:
    """Complete DuckDB statement for a query, preludes included."""
    text = (HERE / f"{query}.sql").read_text()
    first, _, body = text.partition("\n")
    uses = first.removeprefix("-- uses:").split() if first.startswith("-- uses:") else []
    ctes = [c for kind in uses for c in prelude(kind)]
    body = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))
    body = body.lstrip()
    if not ctes:
        return "WITH " + body[1:].lstrip() if body.startswith(",") else body
    return "WITH " + ",\n".join(ctes) + "\n" + body


def available() -> list[str]:
    skip = {"activity_chain", "trial_columns", "merge_history"}
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in skip)
