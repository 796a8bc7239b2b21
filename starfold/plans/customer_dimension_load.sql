-- Customer dimension: holders that keep every declared limit, city flattened in, keyed by id.
WITH c AS (
  SELECT h.id AS CustomerID, h.first_name AS FirstName, h.last_name AS LastName,
         h.gender AS Gender, h.national_id_number AS NationalIdNumber,
         h.date_of_birth AS DateOfBirth, CAST(NULL AS VARCHAR) AS RegionName,
         h.phone_number AS PhoneNumber, h.is_active AS IsActive, ci.name AS CityName,
         ci.region AS Region, ci.population AS Population
  FROM account_holders h LEFT JOIN cities ci ON h.city_id = ci.id
), ok AS (
  SELECT * FROM c
  WHERE FirstName IS NOT NULL AND length(FirstName) <= 100
    AND LastName IS NOT NULL AND length(LastName) <= 100
    AND coalesce(length(Gender) <= 1, true) AND coalesce(length(NationalIdNumber) <= 15, true)
    AND coalesce(length(PhoneNumber) <= 20, true) AND coalesce(length(CityName) <= 100, true)
    AND coalesce(length(Region) <= 100, true) AND IsActive IS NOT NULL
    AND coalesce(abs(Population) < 10000000, true)
)
SELECT CAST(row_number() OVER (ORDER BY CustomerID) AS INTEGER) AS CustomerKey, CustomerID,
       FirstName, LastName, Gender, NationalIdNumber, DateOfBirth, RegionName, PhoneNumber,
       IsActive, CityName, Region, CAST(Population AS DECIMAL(10,3)) AS Population
FROM ok
