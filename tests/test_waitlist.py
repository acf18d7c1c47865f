from seatwise.operators.add_drop import AddDropRun
from seatwise.plans.cycle import unmet_demand
from seatwise.schemas import TABLES
from seatwise.sources.tables import empty_tables


def test_refused_id_with_a_trailing_space_is_seated_under_its_stored_id(spark):
    # Made-up refusals: the first student got the seat later, the second did not.
    refused = [("A", 202601, "V00000001 ", "V00000001", "OVER_CAPACITY"), ("A", 202601, "V00000002", "V00000002", "OVER_CAPACITY"),
               ("A", 202601, "V00000002", "V00000002", "OVER_CAPACITY"), ("A", 202601, "V00000003", "V00000003", None)]
    requests = spark.createDataFrame(
        refused, "key_course string, term_code int, student_id string, key_student string, reason string")
    stored = empty_tables(spark).with_(
        course_offerings=spark.createDataFrame([("A", 202601, "t", "i", 1)], TABLES["course_offerings"]),
        enrollments=spark.createDataFrame([("A", 202601, "V00000001", None)], TABLES["enrollments"]))
    run = AddDropRun(tables=stored, outcomes=requests, registration=None, requests=requests)
    assert [tuple(r) for r in unmet_demand(run, stored).collect()] == [("A", 202601, 1, 3, 2, 1)]
