"""A hand-sized set of raw CSV extracts with the awkward cases, written for the tests.

All names, identifiers and values are made up for the tests.
"""

from __future__ import annotations

from pathlib import Path

PATIENTS = '''Id,BIRTHDATE,FIRST,LAST,MARITAL,RACE,ETHNICITY,GENDER,CITY,STATE,ZIP,EXTRA
p1,1960-06-30,Ana,Ames,M,white,nonhispanic,F,Boston,MA,02138,x
p2,1960-07-01,Ben,"Bell, ""Jr""",,black,nonhispanic,M,Salem,MA,1970.0,x
p3,2000-02-29,Cy,Cole,S,asian,hispanic,M,Lowell,MA,,x
p4,,Di,Dunn,S,other,hispanic,F,Quincy,MA,02169-1234,x
'''

PROVIDERS = """Id,ORGANIZATION,NAME,SPECIALITY,CITY,STATE
d1,o1,Eve Egan,GENERAL PRACTICE,Boston,MA
"""

ENCOUNTERS = """Id,START,STOP,PATIENT,PROVIDER,ENCOUNTERCLASS,BASE_ENCOUNTER_COST,TOTAL_CLAIM_COST,REASONCODE
e1,2024-02-27T22:00:00Z,2024-02-28T01:00:00Z,p1,d1,emergency,100.00,250.50,44054006
e2,2024-03-02T08:00:00Z,2024-03-03T09:00:00Z,p1,d1,inpatient,100.00,1000.25,
e3,2024-02-29T10:00:00Z,,p2,d1,ambulatory,80.00,,
e4,2024-03-01T10:00:00Z,2024-03-01T11:00:00Z,p4,d1,wellness,0.00,0.00,
"""

CONDITIONS = """START,PATIENT,ENCOUNTER,CODE,DESCRIPTION
2024-02-27,p1,e1,44054006,Diabetes mellitus type 2
2024-02-27,p1,e1,44054006,Adult-onset DM
2024-03-02,p1,e2,44054006,Diabetes mellitus type 2
2024-02-25,p2,e3,714628002,Prediabetes
2024-03-01,p4,e4,E11,
2024-03-01,p4,e4,E11.9,T2DM uncomplicated
not-a-date,p2,e3,4855003,Diabetic retinopathy
"""

OBSERVATIONS = """DATE,PATIENT,ENCOUNTER,CODE,DESCRIPTION,VALUE,UNITS,TYPE
2024-02-27T22:30:00Z,p1,e1,4548-4,Hemoglobin A1c,7.2,%,numeric
2024-03-02T08:30:00Z,p1,e2,4548-4,Hemoglobin A1c,<5,%,numeric
2024-02-29T10:30:00Z,p2,e3,72166-2,Smoking status,Never smoker,,text
2024-03-01T10:30:00Z,p4,,E11,Shadowed by condition,12,,date
"""

EXTRACTS = {
    "patients": PATIENTS,
    "providers": PROVIDERS,
    "encounters": ENCOUNTERS,
    "conditions": CONDITIONS,
    "observations": OBSERVATIONS,
}


def write_extracts(folder: str, edits: dict[str, tuple[str, str]] | None = None) -> str:
    """Write the five CSVs into `folder`; `edits` maps an extract to one (old, new) text swap."""
    root = Path(folder)
    root.mkdir(parents=True, exist_ok=True)
    for name, text in EXTRACTS.items():
        if edits and name in edits:
            old, new = edits[name]
            assert old in text, (name, old)
            text = text.replace(old, new, 1)
        (root / f"{name}.csv").write_text(text)
    return str(root)
