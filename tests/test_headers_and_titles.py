"""Header names, title and name flags, people filters and odd ports, on small made-up values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gleaner.functions.headers import normalized_header
from gleaner.functions.text import flag_name, flag_title
from gleaner.functions.urls import port_of
from gleaner.operators.recipes import filter_people


def evaluated(spark, values, expression):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").select("i", expression.alias("r"))
    return [r.r for r in rows.orderBy("i").collect()]


def test_headers_name_fields_or_become_slugs(spark):
    headers = ["Full Name", "E-mail", "Email Address", "Phone #", "Telefone", "Postion", "Job Title", "Office Hours", "", None, "Column 0"]
    expected = ["name", "email", "email", "phone", "phone", "title", "title", "office_hours", "column_8", "column_9", "column_0"]
    assert evaluated(spark, headers, normalized_header(F.col("v"), F.col("i"))) == expected


def test_headers_that_look_like_fields(spark):
    headers = ["Tel", "Phones", "Staff", "Games", "Tile", "Name & Title", "Staff Title", "Name / E-mail"]
    expected = ["phone", "phone", "name", "games", "tile", "name", "title", "email"]
    assert evaluated(spark, headers, normalized_header(F.col("v"), F.col("i"))) == expected


def test_all_blank_headers_are_numbered(spark):
    assert evaluated(spark, ["", " ", "-"], normalized_header(F.col("v"), F.col("i"))) == ["column_0", "column_1", "column_2"]


def test_titles_and_names(spark):
    values = ["Head Coach", "ann lee", "Golf", "Ann Coachman", "ann@x.example.edu", "555-0101 ext", "Ann", "", None]
    assert evaluated(spark, values, flag_title(F.col("v"))) == [True, False, True, False, False, False, False, False, False]
    assert evaluated(spark, values, flag_name(F.col("v"))) == [False, True, False, True, False, False, False, False, False]


def test_people_filters_drop_titles_and_short_names(spark):
    rows = [("Head Coach", "x", 3, False, True), ("Al", "x", 3, False, True), ("Ann Lee", "", 3, True, True), ("Ann Lee", "", 3, False, True)]
    records = spark.createDataFrame(rows, "name string, title string, min_name_len int, need_title boolean, name_not_title boolean")
    assert [r.name for r in filter_people(records).collect()] == ["Ann Lee"]


@pytest.mark.parametrize(("url", "port"), [("http://h:99999999999/", "99999999999"), ("http://h:0080/", "80"), ("https://h/", "443")])
def test_ports_of_any_length(spark, url, port):
    assert evaluated(spark, [url], port_of(F.col("v"))) == [port]
