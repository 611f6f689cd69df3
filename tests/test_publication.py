"""All reports from one folder of raw exports. The exports are made up for the tests."""

import os

import pytest
from pyspark.errors import AnalysisException

from tablekit.plans import publication
from tablekit.plans.orders import EXPORT_HEADER

from .conftest import rows

ADDRESS = '"9 Elm St, New York, NY 10001"'
EXPORTS = {
    "order_lines/jan.csv": [",".join(EXPORT_HEADER), f"1,Pen,2,1.5,01/05/19 10:00,{ADDRESS}", f"1,Ink,1,4,01/05/19 10:00,{ADDRESS}", ",,,,,"],
    "order_lines/feb.csv": [",".join(EXPORT_HEADER), f"2,Pen,1,1.5,02/05/18 11:00,{ADDRESS}", ",".join(EXPORT_HEADER)],
    "film_credits/a.tsv": ["Ana\tDawn\t1999", "Bo\tDawn\t1999", "Bo\tEcho\t2001"],
    "film_ratings/a.tsv": ["8.5\tDawn\t1999", "6.0\tEcho\t2001"],
    "people/a.json": ['{"name": "Ana", "age": 40, "city": "Pau", "over_30": true}'],
    "people/b.json": ['[{"name": "Bo", "age": 20}]'],
    "staff_sales/a.csv": ["name,units,amount,city,code", "Ana,3,10,Pau,K07", ",,,,"],
}


def write_exports(folder, exports):
    for name, lines in exports.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")


def test_reports_are_published_as_a_whole(spark, scratch):
    exports, target = f"{scratch}/exports", f"{scratch}/reports"
    write_exports(exports, EXPORTS)
    counts = dict(rows(publication.publish_all_reports(spark, exports, target)))
    assert len(counts) == 17
    assert {name: publication.read_report(spark, target, name).count() for name in counts} == counts
    assert counts["clean_order_lines"] == 3 and counts["enrich_people"] == 2 and counts["clean_staff_sales"] == 1
    assert rows(publication.read_report(spark, target, "monthly_revenue")) == [(1, 7.0)]
    assert rows(publication.read_report(spark, target, "best_film_cast")) == [(1999, "Dawn", "Ana"), (1999, "Dawn", "Bo"), (2001, "Echo", "Bo")]

    # A run without one of its exports fails after others are written, and changes nothing for readers.
    broken = f"{scratch}/broken"
    write_exports(broken, {name: lines[:2] for name, lines in EXPORTS.items() if not name.startswith("staff")})
    with pytest.raises(AnalysisException):
        publication.publish_all_reports(spark, broken, target)
    assert publication.read_report(spark, target, "clean_order_lines").count() == 3

    write_exports(exports, {"order_lines/jan.csv": EXPORTS["order_lines/jan.csv"][:1], "order_lines/feb.csv": [",".join(EXPORT_HEADER)]})
    counts = dict(rows(publication.publish_all_reports(spark, exports, target)))
    assert counts["clean_order_lines"] == counts["monthly_revenue"] == 0
    assert rows(publication.read_report(spark, target, "clean_order_lines")) == []
