"""Extract parsing, quarantine, CSV round trips and table publishing."""

from __future__ import annotations

import os
import tempfile
from courtside.sources import  sinks


def lines_df(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


# Made-up extract lines for the tests, including a cut-short line, a doubled
# quote inside text, NA, booleans, signed text and a colour with leading zeros.
TEAM_FILE = [
    '"team_id","team_color","team_name","team_winner","team_score","season","game_date"',
    '7,"008348","A ""B"", C",TRUE,101,2024,"2023-10-04"',
    '8,"0a0a0a",NA,FALSE,99,2024,"10/04/2023"',
    '9,"ffffff","Cut',
]
PLAYER_FILE = [
    '"points","athlete_id","plus_minus","did_not_play","athlete_display_name","game_date"',
    '12,5,"+5",FALSE,"NA","2023-10-04"',
    'NA,6,"--",TRUE,NA,"2023-10-04"',
    '3,7,"-3",FALSE,"Zoë ""Z"" Ray","2023-10-05"',
]


def test_published_table_versions(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="tbl-"), "t")
    first = spark.createDataFrame([(1,), (2,)], "x long")
    second = spark.createDataFrame([(3,)], "x long")
    sinks.publish_table(first, table)
    sinks.publish_table(second, table)
    assert [r[0] for r in sinks.read_table(spark, table).collect()] == [3]
    assert sinks.latest_commit(spark, table)[1] == 1
    # A write that never committed stays invisible.
    spark.createDataFrame([(9,)], "x long").write.parquet(f"{table}/versions/99999999999999999999-x")
    assert [r[0] for r in sinks.read_table(spark, table).collect()] == [3]
