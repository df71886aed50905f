"""Schemas, keys and export names of every table the package reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- deliveries

CENSUS_RAW = _struct([("zipcode", S), ("meanincome", I), ("pop", I)])

HOSPITALS_RAW = _struct([
    ("providernumber", S), ("hospitalname", S), ("address", S), ("city", S),
    ("state", S), ("zipcode", S), ("countyname", S), ("x", T.FloatType()),
    ("y", T.FloatType()), ("phonenumber", S), ("numberofdoctors", S),
])


def _provider_raw_names() -> list[str]:
    loc = "businesspracticelocation"
    names = ["npi", "lastname", "firstname", "middlename", "prefix", "suffix",
             "credential", "otherlastname", "otherfirstname", "othermiddlename",
             f"{loc}line1", f"{loc}line2", f"{loc}city", f"{loc}state",
             f"{loc}postalcode", f"{loc}telephonenumber", f"{loc}faxnumber",
             "gender"]
    names += [f"taxonomycode{i}" for i in range(1, 8)]
    names += ["medschool", "gradyear"]
    for i in range(1, 5):
        names += [f"medicareaddress{i}{part}"
                  for part in ("line1", "line2", "city", "state", "zipcode")]
    for i in range(1, 6):
        names += [f"hospitalaffiliationccn{i}", f"hospitalaffiliationlbn{i}"]
    names += [f"{loc}x", f"{loc}y"]
    for i in range(1, 5):
        names += [f"x{i}", f"y{i}"]
    return names


PROVIDER_RAW_NAMES = _provider_raw_names()
PROVIDERS_RAW = _struct([(n, S) for n in PROVIDER_RAW_NAMES])
assert len(PROVIDER_RAW_NAMES) == 67

POSTAL = "businesspracticelocationpostalcode"

# Zero-based positions of the nine provider columns the load keeps.
PROVIDER_KEPT_POSITIONS = [0, 6, 10, 11, 12, 13, 14, 15, 18]
PROVIDER_COLUMNS = [PROVIDER_RAW_NAMES[i] for i in PROVIDER_KEPT_POSITIONS]
# Every kept column except address line 2 must be filled.
PROVIDER_REQUIRED = [c for c in PROVIDER_COLUMNS if c != "businesspracticelocationline2"]
AFFILIATION_COLUMNS = [f"hospitalaffiliationccn{i}" for i in range(1, 6)]
TAXONOMY_COLUMNS = [f"taxonomycode{i}" for i in range(1, 8)]

# ------------------------------------------------------------- stored tables

CENSUS = CENSUS_RAW
HOSPITALS = _struct([(f.name, f.dataType) for f in HOSPITALS_RAW.fields[:-1]]
                    + [("numberofdoctors", I)])
PROVIDERS = _struct([(n, S) for n in PROVIDER_COLUMNS])

KEYS = {
    "census": ["zipcode"],
    "hospitals": ["providernumber"],
    "providers": ["npi"],
    "pop_doctor_ratio": ["zipcode"],
    "pop_doctor_ratio_hospital": ["zipcode", "providernumber"],
    "taxonomy_count": ["zipcode", "taxonomycode1"],
    "taxonomy_count_hospital": ["zipcode", "taxonomycode1", "providernumber"],
    "hospital_numberofdoctors": ["hospitalname"],
}

POP_DOCTOR_RATIO = _struct([("zipcode", S), ("pop", I), ("meanincome", I),
                            ("numberofdoctors", I), ("ratio", T.FloatType())])
POP_DOCTOR_RATIO_HOSPITAL = _struct([
    ("zipcode", S), ("providernumber", S), ("numberofhospitals", I),
    ("hospitalname", S), ("x", S), ("y", S), ("numberofdoctors", I), ("pop", I),
    ("meanincome", I), ("ratio", T.FloatType())])
TAXONOMY_COUNT = _struct([("zipcode", S), ("taxonomycode1", S), ("pop", I),
                          ("meanincome", I), ("count", I)])
TAXONOMY_COUNT_HOSPITAL = _struct([
    ("zipcode", S), ("taxonomycode1", S), ("providernumber", S), ("pop", I),
    ("meanincome", I), ("hospitalname", S), ("x", S), ("y", S), ("count", I),
    ("numberofhospitals", I)])
HOSPITAL_NUMBEROFDOCTORS = _struct([("hospitalname", S), ("numberofdoctors", I)])

# ------------------------------------------------------------------ exports

# Field names of the JSON exports, by stored column name.
EXPORT_NAMES = {
    "zipcode": "ZipCode", "pop": "Pop", "meanincome": "MeanIncome",
    "numberofdoctors": "NumberOfDoctors", "ratio": "Ratio",
    "numberofhospitals": "NumberOfHospitals", "providernumber": "ProviderNumber",
    "hospitalname": "HospitalName", "x": "X", "y": "Y",
    "taxonomycode1": "TaxonomyCode1", "count": "Count",
}


def export_schema(schema: T.StructType) -> T.StructType:
    """The schema of a JSON export of a stored table with ``schema``."""
    return T.StructType([T.StructField(EXPORT_NAMES[f.name], f.dataType, True)
                         for f in schema.fields])


def conform(df, schema: T.StructType):
    """Select, order and convert ``df``'s columns to ``schema``.

    Conversions use ``try_cast`` so a value that does not fit becomes null
    rather than failing the job under ANSI mode.
    """
    from pyspark.sql import functions as F
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name)
                       for f in schema.fields])
