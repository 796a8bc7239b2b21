-- Currency dimension: currencies within the declared text limits, keyed by id.
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS CurrencyKey, id AS CurrencyID,
       code AS Code, name AS Name, short_name AS ShortName, country_name AS CountryName
FROM currencies
WHERE coalesce(length(code) <= 5, true) AND coalesce(length(name) <= 100, true)
  AND coalesce(length(short_name) <= 20, true) AND coalesce(length(country_name) <= 100, true)
