"""Reference SQL building blocks: the cleaned inputs and shared derived tables.

Each entry is a common table expression over the raw input tables, written
in plain SQL for DuckDB so that a query's result can be checked against an
independent statement of it. ``with_inputs`` prefixes a query with the
expressions it needs, in dependency order.
"""

from __future__ import annotations

# name -> (SQL body, names it depends on)
_CTES: dict[str, tuple[str, tuple[str, ...]]] = {
    "lines": ("""
SELECT billing_provider_npi_num AS npi,
       CASE WHEN servicing_provider_npi_num <> '' THEN servicing_provider_npi_num END AS servicing_npi,
       hcpcs_code, claim_from_month AS month,
       total_unique_beneficiaries AS total_beneficiaries, total_claims, total_paid
FROM provider_spending""", ()),
    "registry": ("""
SELECT CAST(npi AS VARCHAR) AS npi, org_name, first_name, last_name, credentials, taxonomy_1,
       practice_address_1, practice_city, practice_state, practice_zip, mailing_zip, practice_phone,
       enumeration_date, sex
FROM provider_registry""", ()),
    "centroids": ("""
SELECT CASE WHEN length(CAST(geoid AS VARCHAR)) < 5 THEN lpad(CAST(geoid AS VARCHAR), 5, '0')
            ELSE CAST(geoid AS VARCHAR) END AS zip,
       intptlat AS latitude, intptlong AS longitude
FROM zip_gazetteer""", ()),
    "excl": ("""
SELECT * FROM (
  SELECT regexp_replace(npi, '^\\s+|\\s+$', '', 'g') AS npi,
         regexp_replace(lastname, '^\\s+|\\s+$', '', 'g') AS lastname,
         regexp_replace(firstname, '^\\s+|\\s+$', '', 'g') AS firstname,
         regexp_replace(busname, '^\\s+|\\s+$', '', 'g') AS busname,
         regexp_replace(specialty, '^\\s+|\\s+$', '', 'g') AS specialty,
         regexp_replace(excltype, '^\\s+|\\s+$', '', 'g') AS excltype,
         regexp_replace(excldate, '^\\s+|\\s+$', '', 'g') AS excldate,
         regexp_replace(reindate, '^\\s+|\\s+$', '', 'g') AS reindate,
         regexp_replace(state, '^\\s+|\\s+$', '', 'g') AS state
  FROM exclusion_list) t
WHERE npi IS NOT NULL AND npi <> '' AND npi <> '0000000000'""", ()),
    "pp": ("""
SELECT npi, hcpcs_code, CAST(sum(total_beneficiaries) AS BIGINT) AS total_beneficiaries,
       CAST(sum(total_claims) AS BIGINT) AS total_claims, CAST(sum(total_paid) AS DECIMAL(18,2)) AS total_paid
FROM lines GROUP BY npi, hcpcs_code""", ("lines",)),
    "pm": ("""
SELECT npi, month, CAST(sum(total_beneficiaries) AS BIGINT) AS total_beneficiaries,
       CAST(sum(total_claims) AS BIGINT) AS total_claims, CAST(sum(total_paid) AS DECIMAL(18,2)) AS total_paid
FROM lines GROUP BY npi, month""", ("lines",)),
    "summary": ("""
SELECT npi, min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT hcpcs_code) AS unique_procedures,
       CAST(sum(total_beneficiaries) AS BIGINT) AS total_beneficiaries,
       CAST(sum(total_claims) AS BIGINT) AS total_claims, CAST(sum(total_paid) AS DECIMAL(18,2)) AS total_paid
FROM lines GROUP BY npi""", ("lines",)),
    "psum": ("""
SELECT hcpcs_code, count(DISTINCT npi) AS unique_providers,
       CAST(sum(total_beneficiaries) AS BIGINT) AS total_beneficiaries,
       CAST(sum(total_claims) AS BIGINT) AS total_claims, CAST(sum(total_paid) AS DECIMAL(18,2)) AS total_paid
FROM lines GROUP BY hcpcs_code""", ("lines",)),
    "directory": ("""
SELECT s.npi,
       coalesce(r.org_name, coalesce(r.last_name, '') || ', ' || coalesce(r.first_name, '')) AS name,
       r.practice_state AS state, r.practice_city AS city,
       coalesce(substr(r.practice_zip, 1, 5), substr(r.mailing_zip, 1, 5)) AS zip,
       CASE WHEN p.zip IS NOT NULL THEN p.latitude ELSE m.latitude END AS lat,
       CASE WHEN p.zip IS NOT NULL THEN p.longitude ELSE m.longitude END AS lng,
       s.total_paid, s.total_claims, s.total_beneficiaries, s.unique_procedures, s.first_month, s.last_month
FROM summary s JOIN registry r ON r.npi = s.npi
LEFT JOIN centroids p ON p.zip = substr(r.practice_zip, 1, 5)
LEFT JOIN centroids m ON m.zip = substr(r.mailing_zip, 1, 5)""", ("summary", "registry", "centroids")),
    "catalog": ("""
SELECT ps.hcpcs_code, coalesce(c.short_description, '') AS short_description,
       coalesce(c.long_description, '') AS long_description, ps.unique_providers, ps.total_paid
FROM psum ps LEFT JOIN procedure_codes c ON c.hcpcs_code = ps.hcpcs_code""", ("psum",)),
    "labels": ("""
SELECT hcpcs_code, CASE WHEN short_description <> '' THEN short_description ELSE hcpcs_code END AS description
FROM catalog""", ("catalog",)),
    "matches": ("""
SELECT e.npi, coalesce(d.name, e.lastname || ', ' || e.firstname) AS name, coalesce(d.state, e.state) AS state,
       d.city, d.total_paid, d.total_claims, e.excltype, e.excldate, e.reindate, e.busname, e.specialty
FROM excl e JOIN directory d ON d.npi = e.npi""", ("excl", "directory")),
    "busiest_code": ("""
SELECT hcpcs_code FROM psum ORDER BY unique_providers DESC, hcpcs_code LIMIT 1""", ("psum",)),
    "largest_state": ("""
SELECT state FROM directory WHERE state IS NOT NULL GROUP BY state ORDER BY count(*) DESC, state LIMIT 1""",
                      ("directory",)),
}


def _order(names: tuple[str, ...]) -> list[str]:
    seen: list[str] = []

    def visit(n: str) -> None:
        if n in seen:
            return
        for dep in _CTES[n][1]:
            visit(dep)
        seen.append(n)

    for n in names:
        visit(n)
    return seen


def with_inputs(uses: tuple[str, ...] | list[str], extra_ctes: str, body: str) -> str:
    """``WITH <needed inputs>, <extra_ctes> <body>``; ``extra_ctes`` may be empty."""
    parts = [f"{n} AS ({_CTES[n][0].strip()})" for n in _order(tuple(uses))]
    if extra_ctes.strip():
        parts.append(extra_ctes.strip())
    return "WITH " + ",\n".join(parts) + "\n" + body.strip()
