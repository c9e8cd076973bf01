"""Entity resolution queries: shared and mistyped CNICs, golden records, identity clusters and near-duplicate files."""

from pyspark.sql import DataFrame, SparkSession

from rosterdock.operators import copies, identity
from rosterdock.queries.sql_terms import PERSON_ID_EXPR, filled
from rosterdock.sources.datasets import load

_PEOPLE_CTE = f"people AS (SELECT *, {PERSON_ID_EXPR} AS person_id FROM staging_rows WHERE person_id IS NOT NULL)"


def shared_cnics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CNICs shared by more than one employee, across all uploads and clients."""
    return identity.find_shared_cnics(load(spark, data_dir, "staging_rows"))


SHARED_CNICS_SQL = f"""
WITH {_PEOPLE_CTE}
SELECT person_id, count(DISTINCT row(client_code, emp_code)) AS employees, count(DISTINCT client_code) AS client_count,
    count(DISTINCT upload_id) AS uploads, count(DISTINCT dob) AS birth_dates, min(upload_id) AS first_upload_id,
    max(upload_id) AS last_upload_id
FROM people WHERE client_code IS NOT NULL AND emp_code IS NOT NULL GROUP BY ALL HAVING employees > 1"""


def mistyped_cnics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of CNICs with the same birth date and a Damerau-Levenshtein distance of 1."""
    return identity.find_mistyped_cnics(load(spark, data_dir, "staging_rows"))


MISTYPED_CNICS_SQL = """
WITH ids AS (
    SELECT dob, translate(cnic, '- ', '') AS id, count(*) AS id_rows FROM staging_rows
    WHERE regexp_full_match(id, '[0-9]{12,14}') GROUP BY ALL)
SELECT dob, a.id AS cnic_a, b.id AS cnic_b, a.id_rows AS rows_a, b.id_rows AS rows_b
FROM ids a JOIN ids b USING (dob) WHERE a.id < b.id AND damerau_levenshtein(a.id, b.id) = 1"""


def best_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one golden record per person, consolidated from all of their staged rows."""
    return identity.build_golden_records(load(spark, data_dir, "staging_rows"))


BEST_PERSON_RECORDS_SQL = f"""
WITH {_PEOPLE_CTE},
voted AS (
    SELECT *, count(emp_name) OVER (PARTITION BY person_id, emp_name) AS name_votes,
        count(dob) OVER (PARTITION BY person_id, dob) AS dob_votes
    FROM people)
SELECT person_id, last(emp_name ORDER BY name_votes, upload_id, row_no) AS emp_name,
    last(dob ORDER BY dob_votes, upload_id, row_no) AS dob,
    last(passport_no ORDER BY passport_no IS NOT NULL, upload_id, row_no) AS passport_no,
    last(mobile_no ORDER BY mobile_no IS NOT NULL, upload_id, row_no) AS mobile_no,
    last(email ORDER BY email IS NOT NULL, upload_id, row_no) AS email,
    count(*) AS source_rows, max(upload_id) AS last_upload_id
FROM voted GROUP BY person_id"""


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each employee to a cluster of employees linked by shared CNICs or passport numbers."""
    return identity.cluster_identities(load(spark, data_dir, "staging_rows"))


def similar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of files whose CNIC sets have a Jaccard similarity of at least 0.8."""
    return copies.find_similar_files(load(spark, data_dir, "employee_rows"))


SIMILAR_FILES_SQL = f"""
WITH members AS (SELECT DISTINCT file_id, cnic FROM employee_rows WHERE {filled("cnic")} IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY file_id) AS size FROM members)
SELECT a.file_id AS file_id_a, b.file_id AS file_id_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.cnic = b.cnic AND a.file_id < b.file_id
GROUP BY a.file_id, b.file_id, a.size, b.size HAVING similarity >= 0.8"""
