"""Jobs that shred what no schema declares. All messages here are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import rows_of
from xmlshred.plans.any_document import shred_any
from xmlshred.plans.new_columns import shred_with_new_columns
from xmlshred.plans.profiles import id_uses
from xmlshred.policy import policy_mapping
from xmlshred.session import case_sensitive_session
from xmlshred.sources.discover import observed_paths
from xmlshred.sources.elements import parse_elements

COLUMNS = "msg_id bigint, sender_code string, sent_at timestamp, received_at timestamp, xml string"
NOON = dt.datetime(2025, 3, 1, 12)


def messages(spark, texts):
    return spark.createDataFrame([(i, "S", NOON, NOON, t) for i, t in enumerate(texts)], COLUMNS)


def test_digest_ignores_layout_and_comments_but_not_content():
    plain = parse_elements("<a x='1' y='2'><b>t</b></a>")
    laid_out = parse_elements("\ufeff<?xml version='1.0'?>\n<a y='2' x='1'>\n  <!-- c --><b><![CDATA[t]]></b>\n</a>\n")
    assert plain.digest == laid_out.digest
    others = ["<a x='1' y='2'><b>u</b></a>", "<a x='1'><b>t</b></a>", "<a x='1' y='2'><B>t</B></a>", "<a x='1' y='2'>t<b/></a>"]
    assert len({plain.digest, *[parse_elements(t).digest for t in others]}) == 5
    assert [parse_elements(t) for t in (None, "", " ", "<a>", "<a/><a/>", "<a>&</a>")] == [None] * 6


def test_tables_follow_from_the_documents(spark, scratch):
    texts = ["<Add><No>1</No><Car vin='a'><Fee>5</Fee></Car><Car><fee>6</fee></Car></Add>",
             "<Add><No> </No><Car vin='b'/></Add>", "<Add><No> </No><Car vin='b'/></Add>",
             "<Stop why=''><Box><Part/><Part k='1'>x<Q>y</Q>z</Part></Box></Stop>", "<Add>", " ", None]
    got = {r["path"]: r for r in rows_of(shred_any(spark, messages(spark, texts), scratch))}
    assert {p: (r["parent_path"], r["row_count"], r["columns"]) for p, r in got.items()} == {
        "Add": (None, 3, ["No"]),
        "Add/Car": ("Add", 4, ["Car_vin", "Fee", "fee"]),
        "Stop": (None, 1, ["Stop_why"]),
        "Stop/Box/Part": ("Stop", 2, ["Part", "Part_k", "Q"])}
    exact = case_sensitive_session(spark)
    cars = exact.read.parquet(os.path.join(scratch, "Add+Car"))
    assert sorted(rows_of(cars.select("Car_vin", "Fee", "fee")), key=str) == sorted(
        [{"Car_vin": "a", "Fee": "5", "fee": None}, {"Car_vin": None, "Fee": None, "fee": "6"},
         {"Car_vin": "b", "Fee": None, "fee": None}, {"Car_vin": "b", "Fee": None, "fee": None}], key=str)
    adds = exact.read.parquet(os.path.join(scratch, "Add"))
    assert cars.join(adds, cars["FK"] == adds["PK"], "left_anti").count() == 0
    assert cars.select("PK").distinct().count() == 3  # the second delivery repeats its rows
    bad = spark.read.parquet(os.path.join(scratch, "_quarantine"))
    assert {(r["msg_id"], r["reason"]) for r in bad.collect()} == {(4, "malformed"), (5, "blank"), (6, "null")}


def test_no_messages_give_no_tables(spark, scratch):
    assert shred_any(spark, messages(spark, []), scratch).count() == 0


def test_undeclared_items_become_columns_of_the_nearest_table(spark, scratch):
    root = "PersAutoPolicyModRq"
    party = ("<GeneralPartyInfo><NameInfo status='old'/><NameInfo><CommlName lang='fr'/></NameInfo>"
             "<NameInfo status=''><TaxIdentity/></NameInfo></GeneralPartyInfo>")
    texts = [f"<{root}><RequId src='web'>1</RequId><Note>a</Note><Note> </Note><note>b</note>"
             f"<Producer><Remark by='x'>r</Remark><ItemIdInfo/><ItemIdInfo late='1'/>{party}</Producer><Producer/></{root}>",
             f"<{root}><RequId>2</RequId><Producer><AgencyId>7</AgencyId></Producer></{root}>",
             "<Other><Extra>1</Extra></Other>", f"<{root}>"]
    got = shred_with_new_columns(spark, messages(spark, texts), policy_mapping(), scratch, num_files=1)
    new = {(r["table_name"].removeprefix("TABLE_" + root), r["column_name"]): r["filled"]
           for r in rows_of(got.where(~F.col("declared")))}
    names = "_Producer_GeneralPartyInfo_NameInfo"
    assert new == {("", "RequId_src"): 1, ("", "note"): 1, ("_Producer", "Remark"): 1, ("_Producer", "Remark_by"): 1,
                   ("_Producer", "AgencyId"): 1, (names, "NameInfo_status"): 2, (names + "_CommlName", "CommlName_lang"): 1}
    commercial = spark.read.parquet(os.path.join(scratch, f"TABLE_{root}{names}_CommlName"))
    stored = spark.read.parquet(os.path.join(scratch, f"TABLE_{root}{names}"))
    paired = commercial.join(stored, "FK_PersAutoPolicyModRq_Producer").where(
        commercial["FK_GeneralPartyInfo_NameInfo"] == stored["PK_GeneralPartyInfo_NameInfo"])
    assert {(r[0], r[1]) for r in paired.select("CommlName_lang", "NameInfo_status").collect()} == {
        (None, "old"), ("fr", None), (None, "")}
    for table in os.listdir(scratch):
        assert len([f for f in os.listdir(os.path.join(scratch, table)) if f.endswith(".parquet")]) == 1
    assert spark.read.parquet(os.path.join(scratch, "_quarantine")).count() == 1


def test_discovery_counts_documents_and_tells_names_apart_by_case(spark):
    texts = ["<R><No id=''/><no>1</no></R>", "<R id='a'><No>2</No><No ID='b'/></R>", "<Q/>", "<Rest/>", "<R>"]
    assert {r["path"]: (r["attributes"], r["repeated"], r["has_text"], r["documents"])
            for r in observed_paths(messages(spark, texts), "R").collect()} == {
        "R": (["id"], False, False, 2), "R/No": (["ID", "id"], True, True, 2), "R/no": ([], False, True, 1)}


def test_id_uses():
    assert id_uses("<R id='a'><P id='a'/><P id='b'/><P id='b'/><P id='b'/><P id=''/><P ID='c'/><P id='c'/></R>") == (2, 3, 1)
    assert id_uses("<R><P id='a'/></R>") == (0, 0, 0)
