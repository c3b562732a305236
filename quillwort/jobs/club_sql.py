"""DuckDB reference queries for the club jobs with their default parameters."""

OBSERVERS_AT_LOCATION = """
SELECT DISTINCT person FROM sightings WHERE loc_name = 'Ombrel Flat' AND person IS NOT NULL
"""

SAME_FLOWER_AT_TWO_LOCATIONS = """
SELECT DISTINCT person
FROM sightings a JOIN sightings b USING (person, comname)
WHERE a.loc_name = 'Tessvin Mill' AND b.loc_name = 'Yarlith Spring'
"""

SPECIES_SEEN_ABOVE_ELEVATION = """
SELECT DISTINCT genus, species
FROM sightings JOIN features USING (loc_name) JOIN flowers USING (comname)
WHERE person IN ('Ilvane Torreth', 'Brenko Ulmavy') AND elev > 8250
"""

MAPS_WITH_AUGUST_SIGHTING = """
SELECT map_name
FROM sightings JOIN features USING (loc_name)
WHERE comname = 'Ashen bellwisp' AND month(sighted) = 8
"""

GENERA_WITH_SEVERAL_SPECIES = """
SELECT genus, count(species) AS n_species FROM flowers GROUP BY genus HAVING count(species) > 1
"""

MOST_SIGHTED_FLOWER = """
SELECT comname, count(sight_id) AS n_sightings
FROM sightings WHERE comname IS NOT NULL
GROUP BY comname ORDER BY n_sightings DESC, comname LIMIT 1
"""

PEOPLE_NEVER_AT_TOWER = """
SELECT person_id, person FROM people p
WHERE NOT EXISTS (
    FROM sightings s JOIN features f USING (loc_name)
    WHERE s.person = p.person AND f.loc_class = 'Tower')
"""

SIGHTINGS_PER_LOCATION_CLASS = """
SELECT loc_class, count(sight_id) AS n_sightings
FROM sightings JOIN features USING (loc_name) GROUP BY loc_class
"""

MONTHLY_FLOWER_COVERAGE = """
SELECT month(sighted)::INT AS month_no, monthname(sighted) AS month_name,
    ((200 * count(DISTINCT comname) + size) // nullif(2 * size, 0) * 0.01)::DECIMAL(12, 2)
        AS fraction
FROM sightings JOIN (SELECT comname, count(flow_id) OVER () AS size FROM flowers) USING (comname)
WHERE sighted IS NOT NULL GROUP BY month_no, month_name, size
"""

PEOPLE_ON_EVERY_SUMMIT = """
SELECT person_id, person FROM people p
WHERE NOT EXISTS (
    FROM features f
    WHERE map_name = 'Quarnet Ridge' AND loc_class = 'Summit' AND loc_name <> 'Iskarn Crown'
        AND NOT EXISTS (FROM sightings s WHERE s.person = p.person AND s.loc_name = f.loc_name))
"""

COLLECTION_COMPLETION_DATES = """
SELECT person, max(first_seen) AS completed
FROM (
    SELECT person, comname, min(sighted) AS first_seen
    FROM sightings SEMI JOIN flowers USING (comname) SEMI JOIN people USING (person)
    WHERE sighted IS NOT NULL GROUP BY person, comname)
GROUP BY person HAVING count(*) = (SELECT count(*) FROM flowers)
"""

BEST_LATITUDE_RANGE = """
WITH places AS (
    SELECT latitude, (SELECT count(sight_id) FROM sightings s WHERE s.loc_name = f.loc_name) AS n
    FROM features f),
ranges AS (
    SELECT DISTINCT lat_low, latitude AS lat_high,
        count(*) OVER upward AS size, sum(n) OVER upward AS n
    FROM (SELECT DISTINCT latitude AS lat_low FROM places) JOIN places ON latitude >= lat_low
    WINDOW upward AS (PARTITION BY lat_low ORDER BY latitude))
SELECT lat_low, lat_high, n::BIGINT AS n_sightings
FROM ranges WHERE size <= 20 QUALIFY n = max(n) OVER ()
"""

FLOWERS_AT_LOCATION = """
SELECT DISTINCT comname FROM sightings WHERE loc_name = 'Drevmoor Knob' AND comname IS NOT NULL
"""

GENERA_AT_LOCATION = """
SELECT DISTINCT genus FROM sightings JOIN flowers USING (comname)
WHERE loc_name = 'Ulmeth Dome' AND genus IS NOT NULL
"""

VISITORS_OF_FLOWER_SITES = """
SELECT DISTINCT person FROM sightings
WHERE person IS NOT NULL
    AND loc_name IN (SELECT loc_name FROM sightings WHERE comname = 'Veiled duskplume')
"""

VISITORS_OF_ALL_FLOWER_SITES = """
SELECT person FROM (SELECT DISTINCT person FROM sightings WHERE person IS NOT NULL) p
WHERE NOT EXISTS (
    FROM features f
    WHERE loc_name IN (SELECT loc_name FROM sightings WHERE comname = 'Veiled duskplume')
        AND NOT EXISTS (FROM sightings s WHERE s.person = p.person AND s.loc_name = f.loc_name))
"""

OBSERVERS_AVOIDING_GENUS_SITES = """
SELECT person FROM sightings WHERE person IS NOT NULL
EXCEPT
SELECT person FROM sightings WHERE loc_name IN (
    SELECT loc_name FROM sightings JOIN flowers USING (comname) WHERE genus = 'Orvanthea')
"""

PERSON_LIFE_LISTS = """
SELECT person_id, count(s.person) AS n_sightings, count(DISTINCT comname)::INT AS n_flowers,
    list_sort(list_distinct(list(comname))) AS flower_names,
    min(sighted) AS first_sighted, max(sighted) AS last_sighted
FROM people p LEFT JOIN sightings s ON s.person = p.person GROUP BY person_id
"""

SIGHTINGS_STREAM_LIFE_LISTS = """
SELECT person, comname, min(sighted) AS first_sighted, max(sighted) AS last_sighted,
    count(*) AS n_sightings
FROM (SELECT DISTINCT person, comname, loc_name, sighted FROM sightings)
WHERE COLUMNS(*) IS NOT NULL GROUP BY person, comname
"""

OBSERVER_FLOWERS_YEAR_COMPARE = """
SELECT person, comname,
    if(count(DISTINCT year(sighted)) = 2, 'both', 'only_' || min(year(sighted))) AS seen_in,
    count(*) AS n_rows
FROM sightings WHERE year(sighted) IN (2023, 2024) GROUP BY person, comname
"""

SIGHTINGS_UNKNOWN_NAMES = """
SELECT missing_from, name, count(*) AS n_sightings
FROM (
    SELECT 'flowers', comname FROM sightings ANTI JOIN flowers USING (comname)
    UNION ALL SELECT 'features', loc_name FROM sightings ANTI JOIN features USING (loc_name)
    UNION ALL SELECT 'people', person FROM sightings ANTI JOIN people USING (person)
) AS unmatched(missing_from, name)
WHERE name IS NOT NULL GROUP BY ALL
"""

# Maps each raw name in a sightings column to its canonical name in the lookup table, if any.
_CORRECTED_NAMES = """
SELECT given, coalesce(min(name) FILTER (name = given), min(name) FILTER (name = rtrim(given, ' ')),
    if(count(*) FILTER (name NOT LIKE '% ') = 1, min(name) FILTER (name NOT LIKE '% '), NULL)) name
FROM (SELECT DISTINCT {column} AS given FROM sightings)
    JOIN (SELECT DISTINCT {column} AS name FROM {table})
    ON translate(rtrim(given, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        = translate(rtrim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY given
"""

SIGHTINGS_CHAINED_CORRECTIONS = f"""
SELECT sight_id, f.name AS comname, p.name AS person, l.name AS loc_name, sighted
FROM sightings s
    JOIN ({_CORRECTED_NAMES.format(column="comname", table="flowers")}) f ON f.given = s.comname
    JOIN ({_CORRECTED_NAMES.format(column="person", table="people")}) p ON p.given = s.person
    JOIN ({_CORRECTED_NAMES.format(column="loc_name", table="features")}) l ON l.given = s.loc_name
WHERE f.name IS NOT NULL AND p.name IS NOT NULL AND l.name IS NOT NULL
"""

MAP_LATITUDE_SPAN_TOTALS = """
WITH spans AS (
    SELECT map_name, min(latitude) AS lat_low, max(latitude) AS lat_high
    FROM features WHERE map_name IS NOT NULL GROUP BY map_name),
places AS (
    SELECT latitude, (SELECT count(*) FROM sightings s WHERE s.loc_name = f.loc_name) AS n
    FROM features f)
SELECT map_name, lat_low, lat_high, count(*) AS n_locations, sum(n)::BIGINT AS n_sightings
FROM spans JOIN places ON latitude BETWEEN lat_low AND lat_high GROUP BY ALL
"""

SIGHTINGS_SORTED_EXPORT = """
SELECT row_number() OVER (
    ORDER BY loc_name NULLS LAST, sighted DESC NULLS FIRST, person NULLS LAST,
        comname NULLS LAST, sight_id NULLS LAST) AS pos, *
FROM sightings
"""

FEATURES_UPDATE_WHERE = """
SELECT * REPLACE (if(loc_class = 'Summit' AND elev < 5000, 'Hill', loc_class) AS loc_class)
FROM features
"""

LOCATION_STATUS_INSERT_AND_UPDATE = """
SELECT f.loc_name, count(s.loc_name) > 0 AS visited,
    coalesce(nullif(count(s.loc_name), 0), -1) AS n_sightings, max(sighted) AS last_sighted
FROM features f LEFT JOIN sightings s ON s.loc_name = f.loc_name GROUP BY f.loc_name
"""

SIGHTINGS_DELETE_WHERE = """
SELECT * FROM sightings ANTI JOIN (FROM features WHERE loc_class = 'Mine') USING (loc_name)
"""

SIGHTINGS_PURGE_BY_CONDITION = """
SELECT * FROM sightings WHERE sighted >= DATE '2018-01-01' OR sighted IS NULL
"""

_VALIDATION_CTES = """
checked_sightings AS (
    SELECT *, CASE
        WHEN comname IS NULL OR person IS NULL OR loc_name IS NULL OR sighted IS NULL
            THEN 'null_key'
        WHEN greatest(length(comname), length(person), length(loc_name)) > 30 THEN 'too_long'
        WHEN row_number() OVER same_key > 1 THEN 'duplicate_key'
        ELSE 'loaded' END AS outcome
    FROM main.sightings
    WINDOW same_key AS (
        PARTITION BY comname, person, loc_name, sighted ORDER BY sight_id NULLS LAST)),
checked_flowers AS (
    SELECT *, if(greatest(length(comname), length(genus), length(species)) > 30,
        'too_long', 'loaded') AS outcome
    FROM main.flowers),
checked_features AS (
    SELECT *, if(greatest(length(loc_name), length(loc_class), length(map_name)) > 30,
        'too_long', 'loaded') AS outcome
    FROM main.features),
checked_people AS (
    SELECT *, if(length(person) > 30, 'too_long', 'loaded') AS outcome FROM main.people)
"""
_TABLES = ("sightings", "flowers", "features", "people")
_OUTCOMES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, outcome FROM checked_{table}" for table in _TABLES
)
_LOADED_CTES = ", ".join(
    f"{t} AS (FROM checked_{t} WHERE outcome = 'loaded')" for t in _TABLES
)

CLUB_TABLES_LOAD = f"""
WITH {_VALIDATION_CTES} SELECT table_name, outcome, count(*) AS n_rows FROM ({_OUTCOMES}) GROUP BY ALL
"""

_QUESTIONS = {
    "observers_at_location": OBSERVERS_AT_LOCATION,
    "same_flower_at_two_locations": SAME_FLOWER_AT_TWO_LOCATIONS,
    "species_seen_above_elevation": SPECIES_SEEN_ABOVE_ELEVATION,
    "maps_with_august_sighting": MAPS_WITH_AUGUST_SIGHTING,
    "genera_with_several_species": GENERA_WITH_SEVERAL_SPECIES,
    "most_sighted_flower": MOST_SIGHTED_FLOWER,
    "people_never_at_tower": PEOPLE_NEVER_AT_TOWER,
    "sightings_per_location_class": SIGHTINGS_PER_LOCATION_CLASS,
    "monthly_flower_coverage": MONTHLY_FLOWER_COVERAGE,
    "people_on_every_summit": PEOPLE_ON_EVERY_SUMMIT,
    "collection_completion_dates": COLLECTION_COMPLETION_DATES,
    "best_latitude_range": BEST_LATITUDE_RANGE,
}

CLUB_QUESTIONS_REPORT = f"WITH {_VALIDATION_CTES}, {_LOADED_CTES} " + " UNION ALL ".join(
    f"SELECT {number} AS question, '{name}' AS query_name, count(*) AS n_rows FROM ({query})"
    for number, (name, query) in enumerate(_QUESTIONS.items(), start=1)
)
