"""Every query with plain SQL gives the same rows as DuckDB on that SQL.

The SQL states each rule plainly (window-based de-duplication, joins in the
original order, brute-force distances), so agreement checks the Spark plans
and their rewrites, on both a scale folder and the odd-rows tables.
"""

from __future__ import annotations

import pytest

from care_density.plans import access, loads, quality, reach, reports, requests, steps, updates
from tests.compare import assert_same

CASES = {
    "doctors_within_reach": (reach.doctors_within_reach_job, reach.DOCTORS_WITHIN_REACH_SQL),
    "hospitals_sharing_providers": (quality.hospitals_sharing_providers_job,
                                    quality.HOSPITALS_SHARING_PROVIDERS_SQL),
    "provider_delivery_profile": (quality.provider_delivery_profile_job,
                                  quality.PROVIDER_DELIVERY_PROFILE_SQL),
    "load_census": (loads.load_census_job, loads.LOADED_CENSUS_SQL),
    "load_hospitals": (loads.load_hospitals_job, loads.LOADED_HOSPITALS_SQL),
    "load_providers": (loads.load_providers_job, loads.LOADED_PROVIDERS_SQL),
    "load_row_counts": (loads.load_row_counts_job, loads.LOAD_ROW_COUNTS_SQL),
    "quarantine_providers": (loads.quarantine_providers_job, loads.QUARANTINE_PROVIDERS_SQL),
    "quarantine_hospitals": (loads.quarantine_hospitals_job, loads.QUARANTINE_HOSPITALS_SQL),
    "pop_doctor_ratio": (reports.pop_doctor_ratio_job, reports.POP_DOCTOR_RATIO_SQL),
    "pop_doctor_ratio_hospital": (reports.pop_doctor_ratio_hospital_job,
                                  reports.POP_DOCTOR_RATIO_HOSPITAL_SQL),
    "taxonomy_count": (reports.taxonomy_count_job, reports.TAXONOMY_COUNT_SQL),
    "taxonomy_count_hospital": (reports.taxonomy_count_hospital_job,
                                reports.TAXONOMY_COUNT_HOSPITAL_SQL),
    "hospital_numberofdoctors": (reports.hospital_numberofdoctors_job,
                                 reports.HOSPITAL_NUMBEROFDOCTORS_SQL),
    "distinct_taxonomies": (reports.distinct_taxonomies_job, reports.DISTINCT_TAXONOMIES_SQL),
    "doctors_by_zip": (reports.doctors_by_zip_job, reports.DOCTORS_BY_ZIP_SQL),
    "upsert_census": (updates.upsert_census_job, updates.UPSERT_CENSUS_SQL),
    "upsert_hospitals": (updates.upsert_hospitals_job, updates.UPSERT_HOSPITALS_SQL),
    "upsert_providers": (updates.upsert_providers_job, updates.UPSERT_PROVIDERS_SQL),
    "pop_doctor_ratio_after_update": (updates.pop_doctor_ratio_after_update_job,
                                      updates.POP_DOCTOR_RATIO_AFTER_UPDATE_SQL),
    "export_pop_doctor_ratio_json": (updates.export_pop_doctor_ratio_json_job,
                                     updates.EXPORT_POP_DOCTOR_RATIO_JSON_SQL),
    "provider_changes": (updates.provider_changes_job, updates.PROVIDER_CHANGES_SQL),
    "provider_moves_by_zip": (updates.provider_moves_by_zip_job, updates.PROVIDER_MOVES_BY_ZIP_SQL),
    "report_changes_after_update": (updates.report_changes_after_update_job,
                                    updates.REPORT_CHANGES_AFTER_UPDATE_SQL),
    "parse_lookup_requests": (requests.parse_lookup_requests_job, requests.PARSE_LOOKUP_REQUESTS_SQL),
    "lookup_zip_ratio": (requests.lookup_zip_ratio_job, requests.LOOKUP_ZIP_RATIO_SQL),
    "lookup_hospital_ratios": (requests.lookup_hospital_ratios_job,
                               requests.LOOKUP_HOSPITAL_RATIOS_SQL),
    "lookup_specialty_count": (requests.lookup_specialty_count_job,
                               requests.LOOKUP_SPECIALTY_COUNT_SQL),
    "lookup_specialty_hospitals": (requests.lookup_specialty_hospitals_job,
                                   requests.LOOKUP_SPECIALTY_HOSPITALS_SQL),
    "lookup_providers_by_zip": (requests.lookup_providers_by_zip_job,
                                requests.LOOKUP_PROVIDERS_BY_ZIP_SQL),
    "lookup_miss_rate": (requests.lookup_miss_rate_job, requests.LOOKUP_MISS_RATE_SQL),
    "hot_lookup_zips": (requests.hot_lookup_zips_job, requests.HOT_LOOKUP_ZIPS_SQL),
    "zips_without_hospital": (access.zips_without_hospital_job, access.ZIPS_WITHOUT_HOSPITAL_SQL),
    "providers_per_10k_by_zip": (access.providers_per_10k_by_zip_job,
                                 access.PROVIDERS_PER_10K_BY_ZIP_SQL),
    "top_underserved_zips": (access.top_underserved_zips_job, access.TOP_UNDERSERVED_ZIPS_SQL),
    "specialty_rank_in_zip": (access.specialty_rank_in_zip_job, access.SPECIALTY_RANK_IN_ZIP_SQL),
    "top_specialties_overall": (access.top_specialties_overall_job,
                                access.TOP_SPECIALTIES_OVERALL_SQL),
    "specialty_access_by_state": (access.specialty_access_by_state_job,
                                  access.SPECIALTY_ACCESS_BY_STATE_SQL),
    "specialty_count_by_state": (access.specialty_count_by_state_job,
                                 access.SPECIALTY_COUNT_BY_STATE_SQL),
    "doctors_by_state_county": (access.doctors_by_state_county_job,
                                access.DOCTORS_BY_STATE_COUNTY_SQL),
    "income_band_access": (access.income_band_access_job, access.INCOME_BAND_ACCESS_SQL),
    "pop_doctor_ratio_by_zip3": (access.pop_doctor_ratio_by_zip3_job,
                                 access.POP_DOCTOR_RATIO_BY_ZIP3_SQL),
    "hospital_density_grid": (access.hospital_density_grid_job, access.HOSPITAL_DENSITY_GRID_SQL),
    "credential_mix_by_zip": (access.credential_mix_by_zip_job, access.CREDENTIAL_MIX_BY_ZIP_SQL),
    "affiliated_providers_per_hospital": (access.affiliated_providers_per_hospital_job,
                                          access.AFFILIATED_PROVIDERS_PER_HOSPITAL_SQL),
    "specialty_coverage_by_zip": (access.specialty_coverage_by_zip_job,
                                  access.SPECIALTY_COVERAGE_BY_ZIP_SQL),
    "specialty_deserts": (access.specialty_deserts_job, access.SPECIALTY_DESERTS_SQL),
    "provider_practice_grid": (access.provider_practice_grid_job, access.PROVIDER_PRACTICE_GRID_SQL),
    "zip_access_profile": (access.zip_access_profile_job, access.ZIP_ACCESS_PROFILE_SQL),
    "population_without_hospital_share": (access.population_without_hospital_share_job,
                                          access.POPULATION_WITHOUT_HOSPITAL_SHARE_SQL),
    "all_taxonomy_count": (access.all_taxonomy_count_job, access.ALL_TAXONOMY_COUNT_SQL),
    "duplicate_hospital_numbers": (quality.duplicate_hospital_numbers_job,
                                   quality.DUPLICATE_HOSPITAL_NUMBERS_SQL),
    "duplicate_npis": (quality.duplicate_npis_job, quality.DUPLICATE_NPIS_SQL),
    "duplicate_census_zips": (quality.duplicate_census_zips_job, quality.DUPLICATE_CENSUS_ZIPS_SQL),
    "postal_code_forms": (quality.postal_code_forms_job, quality.POSTAL_CODE_FORMS_SQL),
    "taxonomy_spelling_variants": (quality.taxonomy_spelling_variants_job,
                                   quality.TAXONOMY_SPELLING_VARIANTS_SQL),
    "namesake_hospitals": (quality.namesake_hospitals_job, quality.NAMESAKE_HOSPITALS_SQL),
    "hospitals_outside_census": (quality.hospitals_outside_census_job,
                                 quality.HOSPITALS_OUTSIDE_CENSUS_SQL),
    "providers_outside_census": (quality.providers_outside_census_job,
                                 quality.PROVIDERS_OUTSIDE_CENSUS_SQL),
    "provider_rejects_by_rule": (quality.provider_rejects_by_rule_job,
                                 quality.PROVIDER_REJECTS_BY_RULE_SQL),
    "hospital_record_clusters": (quality.hospital_record_clusters_job,
                                 quality.HOSPITAL_RECORD_CLUSTERS_SQL),
    "nearest_hospital_distance": (quality.nearest_hospital_distance_job,
                                  quality.NEAREST_HOSPITAL_DISTANCE_SQL),
    "provider_distance_to_hospital": (access.provider_distance_to_hospital_job,
                                      access.PROVIDER_DISTANCE_TO_HOSPITAL_SQL),
    "lookup_misses_from_encoding": (requests.lookup_misses_from_encoding_job,
                                    requests.LOOKUP_MISSES_FROM_ENCODING_SQL),
    "join_hospital_counts": (steps.join_hospital_counts_job, steps.JOIN_HOSPITAL_COUNTS_SQL),
    "join_counted_hospitals_census": (steps.join_counted_hospitals_census_job,
                                      steps.JOIN_COUNTED_HOSPITALS_CENSUS_SQL),
    "join_census_hospitals": (steps.join_census_hospitals_job, steps.JOIN_CENSUS_HOSPITALS_SQL),
    "join_taxonomy_hospital_counts": (steps.join_taxonomy_hospital_counts_job,
                                      steps.JOIN_TAXONOMY_HOSPITAL_COUNTS_SQL),
    "scan_table": (steps.scan_table_job, steps.SCAN_TABLE_SQL),
    "export_lines": (steps.export_lines_job, steps.EXPORT_LINES_SQL),
    "project_provider_columns": (steps.project_provider_columns_job,
                                 steps.PROJECT_PROVIDER_COLUMNS_SQL),
    "filter_reported_doctors": (steps.filter_reported_doctors_job,
                                steps.FILTER_REPORTED_DOCTORS_SQL),
    "filter_required_fields": (steps.filter_required_fields_job, steps.FILTER_REQUIRED_FIELDS_SQL),
    "filter_starts_with_letter": (steps.filter_starts_with_letter_job,
                                  steps.FILTER_STARTS_WITH_LETTER_SQL),
    "filter_starts_with_digit": (steps.filter_starts_with_digit_job,
                                 steps.FILTER_STARTS_WITH_DIGIT_SQL),
    "truncate_postal_code": (steps.truncate_postal_code_job, steps.TRUNCATE_POSTAL_CODE_SQL),
    "people_per_doctor": (steps.people_per_doctor_job, steps.PEOPLE_PER_DOCTOR_SQL),
    "apportioned_people_per_doctor": (steps.apportioned_people_per_doctor_job,
                                      steps.APPORTIONED_PEOPLE_PER_DOCTOR_SQL),
    "join_census_doctors": (steps.join_census_doctors_job, steps.JOIN_CENSUS_DOCTORS_SQL),
    "join_census_providers": (steps.join_census_providers_job, steps.JOIN_CENSUS_PROVIDERS_SQL),
    "sum_doctors_by_zip": (steps.sum_doctors_by_zip_job, steps.SUM_DOCTORS_BY_ZIP_SQL),
    "count_hospitals_by_zip": (steps.count_hospitals_by_zip_job, steps.COUNT_HOSPITALS_BY_ZIP_SQL),
    "count_providers_by_zip_taxonomy": (steps.count_providers_by_zip_taxonomy_job,
                                        steps.COUNT_PROVIDERS_BY_ZIP_TAXONOMY_SQL),
    "count_providers_by_hospital_taxonomy": (steps.count_providers_by_hospital_taxonomy_job,
                                             steps.COUNT_PROVIDERS_BY_HOSPITAL_TAXONOMY_SQL),
}

# The odd-rows run covers the queries; the single steps run on one folder.
ODD = sorted(n for n in CASES if n not in {
    "scan_table", "export_lines", "project_provider_columns", "filter_reported_doctors",
    "filter_required_fields", "filter_starts_with_letter", "filter_starts_with_digit",
    "truncate_postal_code", "people_per_doctor", "apportioned_people_per_doctor",
    "join_census_doctors", "join_census_providers", "sum_doctors_by_zip", "count_hospitals_by_zip",
    "count_providers_by_zip_taxonomy", "count_providers_by_hospital_taxonomy",
    "join_hospital_counts", "join_counted_hospitals_census", "join_census_hospitals",
    "join_taxonomy_hospital_counts"})


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_plain_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", ODD)
def test_matches_plain_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), sql, odd_dir)
