"""Column rules against hand-made vectors, including odd inputs (nulls, padding, empty lists)."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirestream.functions import rules


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_normalize_workmode(spark):
    got = one_col(spark, ["Remote", "ON-SITE", "Hybrid", "hybrid", "Home office", "flexible", "", None],
                  rules.normalize_workmode)
    assert got == ["remote", "on-site", "hybrid", "hybrid", "on-site", "hybrid", None, None]


def test_normalize_workmode_is_idempotent(spark):
    once = one_col(spark, ["Remote", "office", "x", None], rules.normalize_workmode)
    assert one_col(spark, once, rules.normalize_workmode) == once


def test_infer_workmode_per_source(spark):
    titles = ["Marketing Mix Analyst", "Remote Developer", "On-Site Engineer", None]
    assert one_col(spark, titles, lambda c: rules.infer_workmode(c, "ats")) == \
        ["hybrid", "remote", "on-site", "hybrid"]
    assert one_col(spark, titles, lambda c: rules.infer_workmode(c, "board")) == \
        ["on-site", "remote", "on-site", "on-site"]
    assert one_col(spark, titles, lambda c: rules.infer_workmode(c, "cards")) == \
        ["hybrid", "remote", "on-site", "on-site"]


def test_ats_location(spark):
    got = one_col(spark, ['["Romania-Arad"]', "Romania-Cluj", "Sibiu", "[]", '["Bucharest"]', None,
                          '[1, "a"]', "Bucuresti Nord"], rules.ats_location)
    assert got == [["Arad"], ["Cluj-Napoca"], ["România"], [], ["Bucharest"], ["România"],
                   ["România"], ["București"]]


def test_card_and_board_location(spark):
    assert one_col(spark, ["Romania Baia Mare", "Romania", "  ", None, "Cluj, Romania"], rules.card_location) == \
        [["Baia Mare"], ["România"], ["România"], ["România"], ["Cluj, Romania"]]
    assert one_col(spark, ["Deva", "", None], rules.board_location) == [["Deva"], ["România"], ["România"]]


def test_whitelist_locations(spark):
    values = [["România"], ["Bucharest"], ["Bulgaria"], ["Cluj-Napoca"], [], ["ROMANIA", "Paris", "sibiu"],
              [" Arad "], ["Bucuresti"], ["Arad, Romania"], None]
    got = one_col(spark, values, rules.whitelist_locations, "array<string>")
    assert got == [["România"], ["Bucharest"], ["România"], ["Cluj-Napoca"], ["România"], ["România", "sibiu"],
                   [" Arad "], ["România"], ["România"], ["România"]]
    assert one_col(spark, got, rules.whitelist_locations, "array<string>") == got


def test_keywords_match_inside_words(spark):
    df = spark.createDataFrame([("JavaScript", ""), ("", "email"), (None, None)], "t string, x string")
    got = [r[0] for r in df.select(rules.keywords("t", "x")).collect()]
    assert got == [["java", "javascript"], ["ai"], []]


def test_experience(spark):
    got = one_col(spark, ["3-5 ani, 1-2ani minimum 7 years", "Minimum 7 years", "nothing", None],
                  rules.experience)
    assert got == [["3-ani", "1-ani"], ["7-ani"], [], []]


def test_salary(spark):
    got = one_col(spark, ["5000 - 8000 ron", "900-1200 euro", "12000-9000 lei", "10000-15000 ron",
                          "5.000-8.000 ron", None], rules.salary)
    assert got == ["5000-8000 RON", "900-1200 EUR", "2000-9000 LEI", None, None, None]


def test_build_tags_order_and_cap(spark):
    df = spark.createDataFrame([("", "SQL, 2-4 ani, part time, remote")], "t string, x string")
    assert df.select(rules.build_tags("t", "x")).first()[0] == ["sql", "2-ani", "part-time", "remote"]
    many = " ".join(["python java sql react docker git agile html css rest api excel sap erp crm",
                     "english german french finance audit marketing sales retail training"])
    df = spark.createDataFrame([("", many + " 3-4 ani bachelor")], "t string, x string")
    tags = df.select(rules.build_tags("t", "x")).first()[0]
    assert len(tags) == 20 and len(set(tags)) == 20 and "3-ani" not in tags


def test_board_tags_need_description(spark):
    df = spark.createDataFrame([("SQL", None), ("SQL", "python")], "t string, d string")
    assert [r[0] for r in df.select(rules.board_tags("t", "d")).collect()] == [[], ["python", "sql"]]


def test_normalize_tags(spark):
    got = one_col(spark, [["Șofer", "şofer", "ȚARĂ", "Java"], [], None, ["a"] * 3 + [f"t{i}" for i in range(30)]],
                  rules.normalize_tags, "array<string>")
    assert got[0] == ["sofer", "tara", "java"]
    assert got[1] == [] and got[2] is None
    assert len(got[3]) == 20 and got[3][0] == "a"


def test_visible_text_and_h1(spark):
    page = ("<html><head><title>T</title><style>.x{}</style></head><body><!-- c --><script>var a=1;</script>"
            "<h1> Senior  <b>Dev</b> </h1><p>Hello&amp;<br>world</p><i")
    df = spark.createDataFrame([(page,)], "b string")
    text, h1 = df.select(rules.visible_text("b"), rules.first_h1("b")).first()
    assert text == "Senior Dev Hello&amp; world"
    assert h1 == "Senior Dev"


def test_page_title_case_insensitive(spark):
    assert one_col(spark, ["<TITLE> A b </TITLE>", "none", None], rules.page_title) == ["A b", None, None]


def test_keyword_hits_equal_a_plain_search(spark):
    terms = ["java", "power bi", "c++", "r", "machine learning", "bi", "sql"]
    texts = ["javascript and power  bi", "power bi, c++", "", " machine learning\nsql", "machine machine learning", "s ql ja va", None]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
    found = dict(rows.select("i", rules.keyword_hits(F.col("text"), terms)).collect())
    assert found == {i: [term for term in terms if term in (text or "")] for i, text in enumerate(texts)}
