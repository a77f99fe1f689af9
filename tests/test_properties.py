"""Properties of the cleaning and normalisation jobs on dirty data."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from innkeep.plans import players as P
from innkeep.plans import staff as S
from innkeep.sources.tables import SCHEMAS, read_table
from tests.conftest import data_dir


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cleaning_is_idempotent(spark):
    raw = read_table(spark, data_dir("odd"), "players")
    once = P.clean(raw)
    twice = P.clean(once.drop("age_group"))
    assert multiset(twice) == multiset(once)


def test_normalised_relations_join_back(spark):
    sheet = read_table(spark, data_dir("odd"), "staff_assignments")
    emp = S.project_relation(sheet, S.RELATIONS["employees_2nf"])
    link = S.project_relation(sheet, S.RELATIONS["employee_jobs_3nf"])
    jobs = S.project_relation(sheet, S.RELATIONS["jobs_3nf"])
    back = link.join(emp, "employee_id").join(jobs, "job_id").select(*sheet.columns)
    distinct_input = sheet.distinct()
    assert distinct_input.exceptAll(back).count() == 0
    # Extra rows appear exactly where an id's dependent facts disagree.
    violating = S.dependency_violations(sheet)
    extra = back.exceptAll(distinct_input)
    if extra.count():
        assert violating.count() > 0


texts = st.one_of(st.none(), st.sampled_from(["", " ", "FC X", "fc x", "Fc X ", "Ünïcödé", "a,b", 'q"q', "41.0",
                                              " 23", "unknown", "19", "36"]))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(*[texts] * 9), min_size=0, max_size=12))
def test_cleaning_properties_on_generated_rosters(spark, rows):
    df = spark.createDataFrame(rows, SCHEMAS["players"])
    cleaned = P.clean(df)
    got = cleaned.collect()
    # No NULLs in kept source columns, clubs lower-cased, no duplicate rows, bands only from numbers.
    assert all(all(r[c] is not None for c in cleaned.columns if c != "age_group") for r in got)
    assert all(r.club == r.club.lower() for r in got)
    assert len(got) == len(set(map(tuple, got)))
    for r in got:
        try:
            numeric = float(r.age.strip()) == float(r.age.strip())
        except ValueError:
            numeric = False
        assert (r.age_group is not None) == numeric
