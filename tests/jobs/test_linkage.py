"""Hand-computed tests for linking extract rows to employees. All data is synthetic."""

from sparkroster.plans.extract import linkage
from sparkroster.plans.extract.linkage import link_records
from tests.support.compare import assert_rows_equal
from tests.support.rows import NAN, make_employee, create_dataframe


def exported(id: int, name: str | None, **overrides) -> dict:
    defaults = {
        "age": 30,
        "salary": 60_000.0,
        "join_date": " 2022-03-04",
        "department": "SALES ",
    }
    return {"id": id, "name": name, **defaults, **overrides}


def test_best_candidates_are_deduplicated_by_id(spark):
    employees = [
        make_employee(1, name="Ada"),
        # Id 2 matches Cy, aged 30, twice: one record differs only in name, the other only in age.
        make_employee(2, name="Bo"),
        make_employee(2, name="Cy", age=31),
        make_employee(3, name="Cy", salary=1.0),
        make_employee(None, name="Cy"),
        make_employee(4, name="Éva", age=50, salary=NAN),
        make_employee(5, name=" ", age=60, salary=-0.0),
    ]
    extract = [
        exported(9, " ADA"),
        exported(9, " ADA"),
        exported(1, "Cy"),
        exported(2, None),
        exported(3, "éVA", age=50, salary=NAN),
        exported(4, " ", age=60, salary=0.0),
        exported(5, "Ada", age=None, department=""),
    ]
    assert_rows_equal(
        link_records(
            create_dataframe(spark, extract, "employee_extract"),
            create_dataframe(spark, employees),
        ),
        [
            (9, " ADA", 5, 1, 1),
            (9, " ADA", 5, 1, 1),
            (1, "Cy", 4, 3, None),
            (2, None, 4, 2, None),
            (3, "éVA", 4, 1, 4),
            (4, " ", 4, 1, 5),
            (5, "Ada", None, 0, None),
        ],
    )


def test_large_block_is_counted_without_materializing_candidate_pairs(spark):
    ids = range(30_000)
    employees_df = create_dataframe(spark, [make_employee(n) for n in ids])
    extract_df = create_dataframe(
        spark, [exported(n, f"Other {n}") for n in ids], "employee_extract"
    )
    match_counts_df = (
        link_records(extract_df, employees_df)
        .groupBy("best_score", "best_count")
        .count()
    )
    assert_rows_equal(match_counts_df, [(4, len(ids), len(ids))])


def test_materializes_blocks_only_for_rows_without_exact_match(spark, monkeypatch):
    original_materialize = linkage.materialize
    block_counts = []

    def count_and_materialize(df, label):
        materialized_df = original_materialize(df, label)
        if "block" in materialized_df.columns:
            block_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(linkage, "materialize", count_and_materialize)
    ages = [31] * 10 + [30] * 190
    employees = [
        make_employee(n, name=f"P{n}", salary=float(n), age=age)
        for n, age in enumerate(ages)
    ]
    extract = [exported(n, f"P{n}", salary=float(n)) for n in range(len(ages))]
    assert_rows_equal(
        link_records(
            create_dataframe(spark, extract, "employee_extract"),
            create_dataframe(spark, employees),
        ),
        [(n, f"P{n}", 5 if age == 30 else 4, 1, n) for n, age in enumerate(ages)],
    )
    assert block_counts == [10]


def test_exact_ties_are_counted_and_hash_collisions_do_not_merge_blocks(spark):
    employees = [
        *(make_employee(id, name="Ada") for id in (1, 1, 2)),
        make_employee(3, name="Ada", age=31),
        make_employee(4, name="Bo", age=40, join_date=None),
    ]
    # Hashing skips nulls, so Bo hashes the same whether "sales" is in join_date or department.
    extract = [
        exported(1, "Ada"),
        exported(2, "Bo", age=40, join_date="sales", department=None),
    ]
    assert_rows_equal(
        link_records(
            create_dataframe(spark, extract, "employee_extract"),
            create_dataframe(spark, employees),
        ),
        [(1, "Ada", 5, 2, None), (2, "Bo", None, 0, None)],
    )
