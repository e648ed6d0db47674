"""Hand-written documents covering the awkward cases, shredded end to end.

Every document here is made up for the test; values only mimic the shape of
policy-change messages.
"""

import pytest
from pyspark.sql import functions as F

import brute
from helpers import rows_of
from xmlshred.functions.text import exact_names
from xmlshred.model import ElementTree, Mapping, MappingError
from xmlshred.operators.shred import Shredder, entity_rows
from xmlshred.plans.batch import with_entity_rows
from xmlshred.plans.layout import compare_layouts
from xmlshred.policy import POLICY_ELEMENTS, POLICY_ENTITIES
from xmlshred.sources.messages import classify_messages, documents

GOLDEN = """<PersAutoPolicyModRq>
  <RequId>RQ-TEST-0001</RequId>
  <TransactionRequestDt id="T1">2025-03-01</TransactionRequestDt>
  <TransactionEffectiveDt id="T2">2025-03-09</TransactionEffectiveDt>
  <Producer id="P1">
    <ItemIdInfo id="I1">
      <AgencyId id="A1">015</AgencyId>
      <InsurerId id="A2">08</InsurerId>
    </ItemIdInfo>
    <GeneralPartyInfo id="G1">
      <NameInfo id="M1">
        <CommlName id="C1"><CommercialName id="B1">First Test Agency</CommercialName></CommlName>
        <TaxIdentity id="X1"><TaxIdTypeCd id="Y1">FEIN</TaxIdTypeCd><TaxId id="">00-0000001</TaxId></TaxIdentity>
      </NameInfo>
      <NameInfo id="M2">
        <CommlName id="C2"><CommercialName id="B2">Second Test Agency</CommercialName></CommlName>
      </NameInfo>
    </GeneralPartyInfo>
    <ProducerInfo id="L1"><ContractNumber id="K1">Ab1</ContractNumber><ProducerSubCode id="K2">007</ProducerSubCode></ProducerInfo>
    <ProducerInfo id="L2"><ContractNumber id="K3">cD2</ContractNumber><ProducerSubCode id="K4">x9</ProducerSubCode></ProducerInfo>
  </Producer>
</PersAutoPolicyModRq>"""

ENTITIES = ["request", "producer", "item_id", "party", "name", "commercial_name", "tax_identity", "producer_info"]


def shred_texts(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "msg_id bigint, xml string")
    s = Shredder(documents(df), carry=("msg_id",))
    return {e: rows_of(s.table(e)) for e in ENTITIES}


def counts(tables):
    return [len(tables[e]) for e in ENTITIES]


def test_golden_shape_and_text_kept(spark):
    t = shred_texts(spark, [GOLDEN])
    assert counts(t) == [1, 1, 1, 1, 2, 2, 1, 2]
    item = t["item_id"][0]
    assert (item["AgencyId"], item["InsurerId"]) == ("015", "08")
    assert t["tax_identity"][0]["TaxId_id"] == ""
    assert {r["ProducerSubCode"] for r in t["producer_info"]} == {"007", "x9"}
    assert {r["ContractNumber"] for r in t["producer_info"]} == {"Ab1", "cD2"}


def _two_names(tax_on: int) -> str:
    """Two NameInfo with equal ids; only name ``tax_on`` (1 or 2) has a TaxIdentity."""
    tax = {n: f'<TaxIdentity id="t"><TaxId>{n}</TaxId></TaxIdentity>' if n == tax_on else "" for n in (1, 2)}
    return (f'<PersAutoPolicyModRq><RequId>R{tax_on}</RequId><Producer id="P"><GeneralPartyInfo>'
            f'<NameInfo id="N1"><CommlName id="c"><CommercialName>a</CommercialName></CommlName>{tax[1]}</NameInfo>'
            f'<NameInfo id="N1"><CommlName id="c"><CommercialName>b</CommercialName></CommlName>{tax[2]}</NameInfo>'
            '</GeneralPartyInfo></Producer></PersAutoPolicyModRq>')


def test_tax_read_from_its_own_name(spark):
    doc = _two_names
    t = shred_texts(spark, [doc(1), doc(2)])
    names = {r["PK_GeneralPartyInfo_NameInfo"]: r for r in t["name"]}
    cn = {r["FK_GeneralPartyInfo_NameInfo"]: r["CommercialName"] for r in t["commercial_name"]}
    assert len(t["tax_identity"]) == 2
    for tax in t["tax_identity"]:
        name_key = tax["FK_GeneralPartyInfo_NameInfo"]
        assert name_key in names
        assert cn[name_key] == {"1": "a", "2": "b"}[tax["TaxId"]]


def test_two_producers_get_their_own_children(spark):
    doc = """<PersAutoPolicyModRq><RequId>R</RequId>
      <Producer id="P1"><ProducerInfo id="L"><ContractNumber>one</ContractNumber></ProducerInfo></Producer>
      <Producer id="P2"><ProducerInfo id="L"><ContractNumber>two</ContractNumber></ProducerInfo>
        <ProducerInfo id="L"><ContractNumber>three</ContractNumber></ProducerInfo></Producer>
    </PersAutoPolicyModRq>"""
    t = shred_texts(spark, [doc])
    prods = {r["PK_PersAutoPolicyModRq_Producer"]: r["Producer_id"] for r in t["producer"]}
    assert len(prods) == 2
    by_parent = {}
    for r in t["producer_info"]:
        by_parent.setdefault(prods[r["FK_PersAutoPolicyModRq_Producer"]], set()).add(r["ContractNumber"])
    assert by_parent == {"P1": {"one"}, "P2": {"two", "three"}}


def test_single_children_and_twins(spark):
    single = "<PersAutoPolicyModRq><Producer><GeneralPartyInfo><NameInfo id='n'/></GeneralPartyInfo>" \
             "<ProducerInfo id='p'/></Producer></PersAutoPolicyModRq>"
    twins = "<PersAutoPolicyModRq><Producer><ProducerInfo id='p'><ContractNumber>c</ContractNumber></ProducerInfo>" \
            "<ProducerInfo id='p'><ContractNumber>c</ContractNumber></ProducerInfo></Producer></PersAutoPolicyModRq>"
    t = shred_texts(spark, [single])
    assert len(t["name"]) == 1 and len(t["producer_info"]) == 1
    t = shred_texts(spark, [twins])
    keys = [r["PK_Producer_ProducerInfo"] for r in t["producer_info"]]
    assert len(keys) == 2 and len(set(keys)) == 2


def test_repeated_document_repeats_rows_with_equal_keys(spark):
    t = shred_texts(spark, [GOLDEN, GOLDEN])
    assert counts(t) == [2, 2, 2, 2, 4, 4, 2, 4]
    assert len({r["PK_PersAutoPolicyModRq"] for r in t["request"]}) == 1


def test_empty_blank_and_padded_text(spark):
    doc = """<PersAutoPolicyModRq><RequId>   </RequId><TransactionRequestDt id="d"/>
      <TransactionEffectiveDt id="e">  2025-01-01 </TransactionEffectiveDt>
      <Producer><ItemIdInfo><AgencyId id="">
      </AgencyId><InsurerId/></ItemIdInfo></Producer></PersAutoPolicyModRq>"""
    t = shred_texts(spark, [doc])
    root = t["request"][0]
    assert root["RequId"] is None and root["TransactionRequestDt"] is None
    assert root["TransactionRequestDt_id"] == "d"
    assert root["TransactionEffectiveDt"] == "  2025-01-01 "
    item = t["item_id"][0]
    assert item["AgencyId"] is None and item["AgencyId_id"] == "" and item["InsurerId"] is None


def test_missing_branches(spark):
    doc = """<PersAutoPolicyModRq><RequId>R</RequId><Producer id="P">
      <GeneralPartyInfo><NameInfo id="n"></NameInfo></GeneralPartyInfo></Producer></PersAutoPolicyModRq>"""
    t = shred_texts(spark, [doc])
    assert t["item_id"] == [] and t["tax_identity"] == []
    assert len(t["commercial_name"]) == 1
    cn = t["commercial_name"][0]
    assert cn["CommlName_id"] is None and cn["CommercialName"] is None and cn["PK_NameInfo_CommlName"]


def test_repeated_singles_keep_first_item_and_last_request_id(spark):
    doc = """<PersAutoPolicyModRq><RequId>first</RequId><RequId>last</RequId><Producer>
      <ItemIdInfo id="a"><AgencyId>001</AgencyId></ItemIdInfo>
      <ItemIdInfo id="b"><AgencyId>002</AgencyId></ItemIdInfo></Producer></PersAutoPolicyModRq>"""
    t = shred_texts(spark, [doc])
    assert t["request"][0]["RequId"] == "last"
    assert (t["item_id"][0]["ItemIdInfo_id"], t["item_id"][0]["AgencyId"]) == ("a", "001")


def test_layout_changes_keep_keys(spark):
    compact = "".join(line.strip() for line in GOLDEN.splitlines())
    other = '<?xml version="1.0" encoding="UTF-8"?>\n<!-- sent by a test -->\r\n' + GOLDEN.replace("\n", "\r\n\t")
    rows = spark.createDataFrame([(GOLDEN, compact), (GOLDEN, other)], "xml string, copy string")
    assert all(r["same_keys"] and r["n_keys"] == 11 for r in rows_of(compare_layouts(rows)))
    changed = GOLDEN.replace("Ab1", "Ab2")
    rows = spark.createDataFrame([(GOLDEN, changed)], "xml string, copy string")
    assert not rows_of(compare_layouts(rows))[0]["same_keys"]


DOC = "<PersAutoPolicyModRq><RequId>1</RequId></PersAutoPolicyModRq>"


TEXTS = [
    (" " * 200_000 + DOC, None), (DOC + "\n" * 200_000, None), (DOC + "<!-- - -->" * 20_000, None), ("<!-- x -->" * 20_000 + DOC, None),
    ("<Producer><ProducerInfo>1</ProducerInfo><ProducerInfo>2</ProducerInfo></Producer>", "other_root"),
    ("<a><a>1</a><a>2</a></a>", "other_root"),
    (DOC.replace("</RequId>", "</RequId><PersAutoPolicyModRqX>1</PersAutoPolicyModRqX><PersAutoPolicyModRqX/>"), None),
    (DOC.replace("<RequId>", "<!-- </PersAutoPolicyModRq><PersAutoPolicyModRq> --><RequId>"), None),
    (DOC + "<Other/>" + DOC, "malformed"), ("<PersAutoPolicyModRq/><PersAutoPolicyModRq/>", "malformed"), (DOC + "x", "malformed"),
    ("x" + DOC, "malformed"), ("<!-- only -->", "malformed"), (" <?xml version='1.0'?>" + DOC, "malformed"),
    ("<?xml version='1.0'?>\n<!DOCTYPE PersAutoPolicyModRq [<!ELEMENT a ANY>]>" + DOC, None), (DOC + "<!DOCTYPE a>", "malformed"),
    ("<?a b?><!-- c -->" + DOC + "<?d?>", None), (DOC + "</xmlshred-text><xmlshred-text>", "malformed"),
]


def test_what_counts_as_a_document(spark):
    df = spark.createDataFrame(list(enumerate(x for x, _ in TEXTS)), "i int, xml string")
    for row in classify_messages(df).collect():
        xml, reason = TEXTS[row.i]
        assert row.reason == reason == brute.classify(xml)[0], xml.strip()[:200]
        assert row.root_tag == (brute.ET.fromstring(xml).tag if reason in (None, "other_root") else None)
        assert row.doc is None if reason else row.doc.RequId == "1"


def test_malformed_rows_are_marked_or_fail(spark):
    texts = [GOLDEN, GOLDEN.replace("</RequId>", "</RequID>"), GOLDEN + "<trailing/>", GOLDEN.replace("&", "&amp;"),
             "<PersAutoPolicyAddRq/>", "   ", None, GOLDEN.replace("First Test", "First & Test")]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "msg_id bigint, xml string")
    got = {r["msg_id"]: r["reason"] for r in rows_of(classify_messages(df).select("msg_id", "reason"))}
    assert got == {0: None, 1: "malformed", 2: "malformed", 3: None, 4: "other_root", 5: "blank", 6: "null",
                   7: "malformed"}
    strict = classify_messages(df.where("msg_id = 1"), strict=True).select("doc")
    with pytest.raises(Exception):
        strict.collect()


def test_mapping_checks():
    tree = ElementTree(POLICY_ELEMENTS)
    Mapping(POLICY_ENTITIES, tree)
    bad = [dict(r) for r in POLICY_ENTITIES]
    bad[1]["cardinality"] = "one"
    with pytest.raises(MappingError):
        Mapping(bad, tree)
    bad = [dict(r) for r in POLICY_ENTITIES]
    bad[2]["path"] = "PersAutoPolicyModRq/Nowhere"
    with pytest.raises(MappingError):
        Mapping(bad, tree)
    rows = [dict(r) for r in POLICY_ELEMENTS]
    rows[1]["parent_path"] = "PersAutoPolicyModRq/Missing"
    with pytest.raises(MappingError):
        ElementTree(rows)


def test_config_tables_match_bundled_mapping(spark, sf_small):
    from xmlshred.plans.mapping import load_mapping
    from xmlshred.policy import policy_mapping, policy_tree

    m = load_mapping(spark, sf_small)
    assert m.tree.rows() == policy_tree().rows()
    assert [vars(e) for e in m.entities] == [vars(e) for e in policy_mapping().entities]
    assert m.tree.record_schema() == policy_tree().record_schema()


def test_names_match_by_case(spark):
    text = """<PersAutoPolicyModRq><RequId>UP</RequId><requid>low</requid><Producer ID="other" id="P1"><itemidinfo/>
<ProducerInfo id="a > b id"><ContractNumber> ID = &lt;requid> </ContractNumber></ProducerInfo>
<ProducerInfo><ContractNumber><![CDATA[<requid ID="x">]]></ContractNumber></ProducerInfo></Producer></PersAutoPolicyModRq>"""
    t = shred_texts(spark, [text])
    assert t["request"][0]["RequId"] == "UP"
    assert t["producer"][0]["Producer_id"] == "P1" and not t["item_id"]
    assert [(r["ProducerInfo_id"], r["ContractNumber"]) for r in t["producer_info"]] == [
        ("a > b id", " ID = <requid> "), (None, '<requid ID="x">')]


@pytest.mark.parametrize("cardinality, ids", [("first", ["M1", None]), ("many", ["M1", "M2", "M3", None])])
def test_an_entity_below_a_level_without_a_table(spark, cardinality, ids):
    rows = [r for r in POLICY_ENTITIES if r["entity"] in ("request", "producer")]
    name = next(r for r in POLICY_ENTITIES if r["entity"] == "name")
    mapping = Mapping([*rows, name | dict(parent_entity="producer", cardinality=cardinality, keep_absent=True)],
                      ElementTree(POLICY_ELEMENTS))
    party = '<GeneralPartyInfo/><GeneralPartyInfo><NameInfo id="M1"/><NameInfo id="M2"/></GeneralPartyInfo>'
    text = (f'<PersAutoPolicyModRq><Producer>{party}<GeneralPartyInfo><NameInfo id="M3"/></GeneralPartyInfo></Producer>'
            "<Producer/></PersAutoPolicyModRq>")
    docs = documents(spark.createDataFrame([(text,)], "xml string"))
    got = rows_of(Shredder(docs, mapping).table("name"))
    assert [r["NameInfo_id"] for r in got] == ids
    assert len({r["PK_GeneralPartyInfo_NameInfo"] for r in got}) == len(ids)
    assert rows_of(docs.select(entity_rows(docs["doc"], mapping)["name"].alias("r")))[0]["r"] == got


def test_each_key_is_hashed_once_for_all_tables(spark):
    docs = documents(spark.createDataFrame([("<PersAutoPolicyModRq/>",)], "xml string"))
    rows = with_entity_rows(docs.withColumn("pk_root", F.lit("root")))
    before = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "100000")
    try:
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", before)
    assert plan.count("sha1(") == len(POLICY_ENTITIES) - 1  # the root's key is given


def test_names_that_differ_in_case_are_told_apart_however_they_are_written(spark):
    texts = {'<a ID="1">': '<a IDID="1">', "<a\tId\n=\n'1'>": "<a\tIdId\n=\n'1'>", "<requid/>": "<requidrequid/>",
             '<a id = "1">': None, "<RequId>": None, "<x>ID=3 <": None, '<x y=" ID=">': None}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", exact_names("t", {"RequId"}, {"id"})).collect()
    assert {t: x for t, x in got} == {t: x or t for t, x in texts.items()}
