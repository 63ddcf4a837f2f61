"""Streaming jobs on made-up line files that land in two waves.

Each job runs over the first wave, stops, and is started again from the same
checkpoint once the second wave has landed; a third start with nothing new must
change nothing. Results are compared with plain Python over all lines.
"""

import datetime as dt
import functools
import re

import pytest

from linkrank.functions.text import crawl_day

from brute import parse_colon


def ts(day, hour, minute=0):
    return dt.datetime(2026, 11, day, hour, minute)


# Made-up crawl files: repeats, a self-loop, malformed lines, a missing fetch
# time, and lines fetched days before the day of the file that delivers them.
WAVE_1 = {
    "links/day=2026-11-01/part-0.txt": [
        ("a:b", ts(1, 10)),
        ("a:b", ts(1, 10, 30)),
        ("a:c", ts(1, 11)),
        ("b:a", ts(1, 11)),
        ("bad line", ts(1, 11)),
    ],
    "links/day=2026-11-02/part-0.txt": [
        ("c:c", ts(2, 1)),
        ("c:d", None),
        (":x", ts(2, 1)),
    ],
}
WAVE_2 = {
    "links/day=2026-11-03/part-0.txt": [
        ("a:b", ts(1, 10, 45)),
        ("d:a", ts(3, 5)),
        ("e:a", ts(3, 5)),
        ("a:e", ts(3, 6)),
    ],
    "links/day=2026-11-04/part-0.txt": [
        ("b:a", ts(2, 23)),
        ("f:", ts(4, 1)),
    ],
}


def all_rows():
    for wave in (WAVE_1, WAVE_2):
        for file, rows in wave.items():
            for line, fetched in rows:
                yield file, line, fetched


def valid_rows():
    for file, line, fetched in all_rows():
        e = parse_colon(line)
        if e:
            yield file, e[0], e[1], fetched


def shuffle_keys(df):
    """What each shuffle of the plan deals rows out by, without the numbers of the columns."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)]


def test_crawl_days_are_read_without_a_date_format(spark):
    # Made-up file names, some with days that no calendar has.
    names = ["2026-11-01", "2024-02-29", "2026-02-30", "2026-13-01", "2026-1-01", "0000-00-00", ""]
    days = spark.createDataFrame([(f"links/day={n}/part-0.txt",) for n in names], "file string").select(crawl_day("file").alias("day"))
    assert [r.day for r in days.collect()] == [dt.date(2026, 11, 1), dt.date(2024, 2, 29), None, None, None, None, None]
    assert "yyyy" not in days._jdf.queryExecution().optimizedPlan().toString()
