"""The one-request-at-a-time pass for offerings whose seat limit can bind.

This module is self-contained (it imports only pandas, inside the function)
so that it can be shipped to Python workers by value, without installing
the package on every executor.
"""

from __future__ import annotations

import sys


def ship_with_tasks() -> None:
    """Send this module's code with each task instead of importing it on workers."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decide_in_order(batches):
    """Decide capacity-bound offerings one request at a time.

    Input rows arrive sorted by (key_course, term_code, seq) within the
    partition, so each offering's requests are contiguous.  The state kept
    is the offering's head count and the students whose seat changed.
    """
    import pandas as pd

    current = None
    present: dict = {}
    count = 0
    cap = None
    for pdf in batches:
        statuses = []
        reasons = []
        cols = zip(pdf["key_course"], pdf["term_code"], pdf["key_student"], pdf["is_add"],
                   pdf["stored_present"], pdf["stored_graded"], pdf["capacity"], pdf["c0"])
        for course, term, student, is_add, stored_present, stored_graded, capacity, c0 in cols:
            if (course, term) != current:
                current = (course, term)
                present = {}
                count = int(c0)
                cap = None if pd.isna(capacity) else int(capacity)
            here = present.get(student)
            if here is None:
                here = bool(stored_present)
            if is_add:
                if here:
                    statuses.append("rejected")
                    reasons.append("ALREADY_ENROLLED")
                elif cap is not None and count + 1 > cap:
                    statuses.append("rejected")
                    reasons.append("OVER_CAPACITY")
                else:
                    statuses.append("applied")
                    reasons.append(None)
                    present[student] = True
                    count += 1
            else:
                if not here:
                    statuses.append("noop")
                    reasons.append("NOT_FOUND")
                elif stored_graded:
                    statuses.append("noop")
                    reasons.append("GRADED")
                else:
                    statuses.append("applied")
                    reasons.append(None)
                    present[student] = False
                    count -= 1
        yield pd.DataFrame({"key_course": pdf["key_course"], "term_code": pdf["term_code"],
                            "key_student": pdf["key_student"], "is_add": pdf["is_add"],
                            "seq": pdf["seq"].astype("int64"), "status": statuses, "reason": reasons})
