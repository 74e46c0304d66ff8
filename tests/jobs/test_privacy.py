"""Hand-computed tests for data erasure and the de-identified pay release."""

import pytest

from sparkroster.plans.privacy import release
from sparkroster.plans.privacy.erasure import (
    IncompleteErasureError,
    erase_deleted_employees,
)
from sparkroster.sources.outputs import OutputFolder
from sparkroster.sources.tables import read_table
from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    delete,
    make_employee,
    create_dataframe,
    make_login,
    upsert,
    write_data_folder,
)

RETAINED_EMPLOYEES = [
    make_employee(2),
    make_employee(2),
    make_employee(3),
    make_employee(None),
]


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Tables where id 1 stays deleted (its later upsert is invalid) and id 2 is re-inserted."""
    return write_data_folder(
        tmp_path / "in",
        employees=[make_employee(1), make_employee(1, age=None), *RETAINED_EMPLOYEES],
        employee_changes=[
            delete(1, 1, 1),
            upsert(2, 2, 1, name=None),
            upsert(3, 5, 2),
            delete(4, 4, 2),
            delete(5, 4, None),
        ],
        login_events=[
            make_login(1, 1, 0),
            make_login(1, 1, 0),
            make_login(2, None, 0),
            make_login(3, 3, 0),
        ],
        mentor_links=[
            {"link_id": link_id, "mentee_id": mentee, "mentor_id": mentor}
            for link_id, (mentee, mentor) in enumerate(
                [(1, 1), (2, 1), (None, 1), (3, None)]
            )
        ],
    )


def test_erasure_removes_all_rows_for_deleted_id_and_can_be_rerun(
    spark, data_dir, tmp_path
):
    folder = OutputFolder(spark, str(tmp_path / "out"))
    folder.write("employees", create_dataframe(spark, [make_employee(1)]))
    assert_rows_equal(
        erase_deleted_employees(spark, data_dir, folder.path),
        [
            ("employees", 6, 2, 1, 4, 2),
            ("employee_extract", 0, 0, 0, 0, 0),
            ("employee_changes", 5, 2, 1, 3, 1),
            ("login_events", 4, 2, 1, 2, 1),
            ("mentor_links", 4, 3, 1, 1, 1),
        ],
    )
    assert_rows_equal(
        folder.read("employees"), create_dataframe(spark, RETAINED_EMPLOYEES)
    )


def test_erasure_raises_if_output_still_contains_deleted_id(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(
        OutputFolder,
        "write",
        lambda folder, name, df: read_table(spark, data_dir, name),
    )
    with pytest.raises(IncompleteErasureError, match="login_events, mentor_links"):
        erase_deleted_employees(spark, data_dir)


def test_erasure_rejects_source_directory_as_output(spark, data_dir):
    with pytest.raises(ValueError, match="overwrite their sources"):
        erase_deleted_employees(spark, data_dir, f"file:{data_dir}/")


def test_release_suppresses_quasi_identifiers_only_as_needed(spark, tmp_path):
    records = [
        *(make_employee(n) for n in range(5)),
        *(make_employee(10 + n, location=f"L{n}") for n in range(5)),
        *(make_employee(20 + n, department=f"D{n}") for n in range(5)),
        *(make_employee(30 + n, age=20) for n in range(3)),
        *(make_employee(40 + n, age=70, salary=100_000.0) for n in (0, 1, 1, 1, 1)),
    ]
    assert_rows_equal(
        release.deidentified_pay_release(
            spark, write_data_folder(tmp_path, employees=records)
        ),
        [(3, "Adult", "Sales", "NYC", "Medium")] * 5
        + [(2, "Adult", "Sales", None, "Medium")] * 5
        + [(1, "Adult", None, None, "Medium")] * 5
        + [(0, None, None, None, "Medium")] * 3
        + [(0, None, None, None, "High")] * 5,
    )


def test_release_suppresses_groups_with_too_few_distinct_employees(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, employees=[make_employee(n % 4) for n in range(20)]
    )
    assert_rows_equal(release.deidentified_pay_release(spark, data_dir), [])


def test_release_writes_nothing_if_k_anonymity_check_fails(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        release, "blur_traits", lambda df, *_: df.selectExpr("*", "3 AS detail_level")
    )
    with pytest.raises(release.DisclosureError):
        release.deidentified_pay_release(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
