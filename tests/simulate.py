"""Plain-Python, row-at-a-time versions of the warehouse rules, for brute-force checks.

They apply loads strictly one batch after another, the way the rules are
stated, so the Spark operators (which apply many batches in one pass) can be
compared against them on small inputs.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

CAL_START, CAL_END = dt.date(2010, 1, 1), dt.date(2021, 1, 1)
OPEN_END = dt.date(9999, 1, 1)


def _q6(step):
    return (
        step["start_date"],
        step["operation_sequence"],
        step["end_date"],
        step["step_name"],
        step["planned_cost"],
        step["actual_cost"],
    )


def _in_cal(step):
    return CAL_START <= step["start_date"] <= CAL_END and CAL_START <= step["end_date"] <= CAL_END


def version_key(dim_rows, product_number, day):
    """Key of the version valid on ``day`` (latest start wins), or None."""
    best = None
    for r in dim_rows.get(product_number, []):
        if r["cost_start_date"] <= day <= r["cost_end_date"]:
            if best is None or r["cost_start_date"] > best["cost_start_date"]:
                best = r
    return None if best is None else best["product_key"]


def index_dim(rows):
    out = defaultdict(list)
    for r in rows:
        out[r["product_number"]].append(r)
    return out


def apply_batches(batches, dims, slots=6, fact=None):
    """Apply step batches in order; ``dims[i]`` is the dimension used by batch i.

    Returns {ref_number: {"product_key", "slots": {n: step}, "total_lag", "max"}}.
    """
    fact = {} if fact is None else fact
    for steps, dim in zip(batches, dims):
        dim_ix = index_dim(dim)
        by_order = defaultdict(list)
        for s in steps:
            by_order[s["work_order_id"]].append(s)
        for wo, rows in by_order.items():
            ref = f"WO-{wo}"
            complete = sorted(
                (r for r in rows if r["start_date"] is not None and r["end_date"] is not None and r["actual_cost"] is not None),
                key=_q6,
            )
            if not complete:
                continue
            row = fact.get(ref)
            base = row["max"] if row else 0
            if row is None:
                first = complete[0]
                key = version_key(dim_ix, first["product_number"], first["start_date"])
                if not (_in_cal(first) and key is not None):
                    continue
                row = fact[ref] = {"product_key": key, "slots": {}, "total_lag": 0, "max": 0}
            for i, step in enumerate(complete, 1):
                slot = base + i
                if slot > slots or not _in_cal(step):
                    continue
                row["slots"][slot] = step
                row["total_lag"] += (step["end_date"] - step["start_date"]).days
                row["max"] = max(row["max"], slot)
    return fact


def load_dimension(dim, stage):
    """One type-2 load: insert unseen (number, start) in key order, copy changed ends."""
    dim = [dict(r) for r in dim]
    by_key = {(r["product_number"], r["cost_start_date"]): r for r in dim}
    next_key = max((r["product_key"] for r in dim), default=0) + 1
    for s in stage:
        k = (s["product_number"], s["cost_start_date"])
        if k in by_key and s["cost_end_date"] is not None and s["cost_end_date"] != by_key[k]["cost_end_date"]:
            by_key[k]["cost_end_date"] = s["cost_end_date"]
    for s in sorted((s for s in stage if (s["product_number"], s["cost_start_date"]) not in by_key), key=lambda s: (s["product_number"], s["cost_start_date"])):
        row = {
            "product_key": next_key,
            "product_number": s["product_number"],
            "product_name": s["product_name"],
            "subcategory_name": s["subcategory_name"] if s["subcategory_name"] is not None else "None",
            "category_name": s["category_name"] if s["category_name"] is not None else "None",
            "cost_start_date": s["cost_start_date"],
            "cost_end_date": s["cost_end_date"] if s["cost_end_date"] is not None else OPEN_END,
            "standard_cost": s["standard_cost"],
        }
        next_key += 1
        dim.append(row)
        by_key[(row["product_number"], row["cost_start_date"])] = row
    return dim


def fact_rows(fact, slots=6):
    """The simulated fact as comparable tuples (ref, key, per-slot values, totals)."""
    out = []
    for ref, row in fact.items():
        values = [ref, row["product_key"]]
        for n in range(1, slots + 1):
            s = row["slots"].get(n)
            values += [None, None, None, None] if s is None else [s["step_name"], s["start_date"], s["end_date"], float(s["actual_cost"])]
        values += [row["total_lag"], row["max"]]
        out.append(tuple(values))
    return sorted(out, key=repr)


def spark_fact_rows(df, slots=6):
    cols = ["ref_number", "product_key"]
    for n in range(1, slots + 1):
        cols += [f"step{n}_name", f"step{n}_start_date", f"step{n}_end_date", f"step{n}_actual_cost"]
    cols += ["total_lag", "max_sequence_number"]
    out = []
    for r in df.select(*cols).collect():
        values = list(r)
        for i in range(2, 2 + 4 * slots, 4):
            if values[i + 1] is not None:
                values[i + 1] = values[i + 1].date()
                values[i + 2] = values[i + 2].date()
                values[i + 3] = float(values[i + 3])
        out.append(tuple(values))
    return sorted(out, key=repr)
