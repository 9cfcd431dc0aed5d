"""Star schema tables that simulate the output of a legacy loader, with synthetic data quality issues."""

import random

from kerbside.star.sql import TABLES
from tests.support.compare import run_sql


def generate_legacy_tables(data_dir: str, seed: int) -> dict[str, list[dict]]:
    """Sample the rows built from the feeds, adding duplicates, altered versions and mismatched ids."""
    rng, tables = random.Random(seed), {}
    for (feed, name), query in TABLES.items():
        source_rows = sorted(run_sql(query, data_dir).to_pylist(), key=str)
        rows = rng.choices(source_rows, k=len(source_rows))
        for index, row in enumerate(
            rng.choices(source_rows, k=len(source_rows) // 2 + 1)
        ):
            column = rng.choice(list(row))
            other_row = rng.choice(source_rows)
            row_id = rng.choice([row["id"], other_row["id"], f"foreign-{index}"])
            rows.append(
                {**row, column: rng.choice([None, other_row[column]]), "id": row_id}
            )
        tables[f"old_{feed}_{name}"] = [*rows, {"id": "nothing else"}]
    return tables
