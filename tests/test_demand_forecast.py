from seatwise.operators.forecast import demand_forecast
from seatwise.schemas import TABLES
from seatwise.sources.tables import empty_tables


def test_all_earlier_terms_count_and_no_forecast_is_null(spark):
    # Made-up head counts: A has three earlier autumns and a spring, B only springs, C nothing.
    counts = {("A", 202209): 8, ("A", 202309): 4, ("A", 202409): 2, ("A", 202501): 50, ("B", 202401): 3, ("B", 202501): 0}
    offered = [(c, t, "title", "name", 10) for c, t in [*counts, ("A", 202509), ("B", 202509), ("C", 202509)]]
    enrolled = [(c, t, f"V{i:08d}", None) for (c, t), n in counts.items() for i in range(n)]
    tables = empty_tables(spark).with_(
        course_offerings=spark.createDataFrame(offered, TABLES["course_offerings"]),
        enrollments=spark.createDataFrame(enrolled, TABLES["enrollments"]))
    got = {r.course_id: (r.forecast, r.history_terms) for r in demand_forecast(tables, fading=0.5).collect()}
    a, b = (2 + 4 * 0.5 + 8 * 0.25) / 1.75, 3 * 0.5 / 1.5
    assert got == {"A": (round(a, 2), 3), "B": (round(b, 2), 2), "C": (round((a + b) / 2, 2), 0)}
    alone = demand_forecast(tables.with_(enrollments=tables.enrollments.limit(0)), term_code=202209).collect()
    assert [(r.course_id, r.forecast, r.history_terms) for r in alone] == [("A", 0.0, 0)]
