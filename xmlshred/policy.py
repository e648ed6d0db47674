"""The bundled mapping: auto-insurance policy-change messages into eight tables.

``POLICY_ELEMENTS`` declares the ``PersAutoPolicyModRq`` element tree and
``POLICY_ENTITIES`` the eight entity tables cut from it. They are the same
rows as the ``element_schema`` and ``shred_mapping`` configuration tables, so
jobs can run without reading those tables; ``policy_shred_by_mapping`` reads
them instead and checks they agree.
"""

from __future__ import annotations

from functools import lru_cache

from .model import ElementTree, Mapping

ROOT_TAG = "PersAutoPolicyModRq"

_R = ROOT_TAG
_P = f"{_R}/Producer"
_G = f"{_P}/GeneralPartyInfo"
_N = f"{_G}/NameInfo"

# Declared element tree: (path, kind, ordinal among siblings, attributes), pre-order.
_ELEMENT_ROWS = [
    (_R, "root", 0, ()),
    (f"{_R}/RequId", "bare", 1, ()),
    (f"{_R}/TransactionRequestDt", "leaf", 2, ("id",)),
    (f"{_R}/TransactionEffectiveDt", "leaf", 3, ("id",)),
    (_P, "repeated", 4, ("id",)),
    (f"{_P}/ItemIdInfo", "repeated", 1, ("id",)),
    (f"{_P}/ItemIdInfo/AgencyId", "leaf", 1, ("id",)),
    (f"{_P}/ItemIdInfo/InsurerId", "leaf", 2, ("id",)),
    (_G, "repeated", 2, ("id",)),
    (_N, "repeated", 1, ("id",)),
    (f"{_N}/CommlName", "single", 1, ("id",)),
    (f"{_N}/CommlName/CommercialName", "leaf", 1, ("id",)),
    (f"{_N}/TaxIdentity", "single", 2, ("id",)),
    (f"{_N}/TaxIdentity/TaxIdTypeCd", "leaf", 1, ("id",)),
    (f"{_N}/TaxIdentity/TaxId", "leaf", 2, ("id",)),
    (f"{_P}/ProducerInfo", "repeated", 3, ("id",)),
    (f"{_P}/ProducerInfo/ContractNumber", "leaf", 1, ("id",)),
    (f"{_P}/ProducerInfo/ProducerSubCode", "leaf", 2, ("id",)),
]

POLICY_ELEMENTS = [
    dict(path=p, tag=p.split("/")[-1], parent_path="/".join(p.split("/")[:-1]) or None,
         kind=k, ordinal=o, attributes=list(a))
    for p, k, o, a in _ELEMENT_ROWS
]

_T = "TABLE_PersAutoPolicyModRq"

# Entity tables: (entity, parent, path, cardinality, keep_absent, include_tags,
# exclude_tags, table_name, pk_column).
_ENTITY_ROWS = [
    ("request", None, _R, "one", False,
     ["RequId", "TransactionRequestDt", "TransactionEffectiveDt"], None,
     _T, "PK_PersAutoPolicyModRq"),
    ("producer", "request", _P, "many", False, ["Producer"], None,
     f"{_T}_Producer", "PK_PersAutoPolicyModRq_Producer"),
    ("item_id", "producer", f"{_P}/ItemIdInfo", "first", False, None, None,
     f"{_T}_Producer_ItemIdInfo", "PK_PersAutoPolicyModRq_Producer_ItemIdInfo"),
    ("party", "producer", _G, "many", False, ["GeneralPartyInfo"], None,
     f"{_T}_Producer_GeneralPartyInfo", "PK_Producer_GeneralPartyInfo"),
    ("name", "party", _N, "many", False, ["NameInfo"], None,
     f"{_T}_Producer_GeneralPartyInfo_NameInfo", "PK_GeneralPartyInfo_NameInfo"),
    ("commercial_name", "name", f"{_N}/CommlName", "one", True, None,
     ["NameInfo", "TaxIdentity", "TaxIdTypeCd", "TaxId"],
     f"{_T}_Producer_GeneralPartyInfo_NameInfo_CommlName", "PK_NameInfo_CommlName"),
    ("tax_identity", "name", f"{_N}/TaxIdentity", "one", False,
     ["TaxIdentity", "TaxIdTypeCd", "TaxId"], None,
     f"{_T}_Producer_GeneralPartyInfo_NameInfo_CommlName_TaxIdentity", "PK_NameInfo_TaxIdentity"),
    ("producer_info", "producer", f"{_P}/ProducerInfo", "many", False, None, None,
     f"{_T}_Producer_ProducerInfo", "PK_Producer_ProducerInfo"),
]

POLICY_ENTITIES = [
    dict(entity=e, parent_entity=p, path=path, cardinality=c, keep_absent=k,
         include_tags=i, exclude_tags=x, table_name=t, pk_column=pk)
    for e, p, path, c, k, i, x, t, pk in _ENTITY_ROWS
]

# The eight tables in the order the batch job writes and reports them.
TABLE_ORDER = [row[7] for row in _ENTITY_ROWS]
ENTITY_ORDER = [row[0] for row in _ENTITY_ROWS]


@lru_cache(maxsize=1)
def policy_tree() -> ElementTree:
    return ElementTree(POLICY_ELEMENTS)


@lru_cache(maxsize=1)
def policy_mapping() -> Mapping:
    return Mapping(POLICY_ENTITIES, policy_tree())
