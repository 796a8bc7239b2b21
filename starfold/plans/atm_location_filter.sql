-- Locations whose type name is ATM ignoring case and trailing blanks.
SELECT lo.id AS location_id, lo.location_type_id, t.name AS type_name
FROM locations lo JOIN location_types t ON lo.location_type_id = t.id
WHERE upper(rtrim(t.name)) = 'ATM'
