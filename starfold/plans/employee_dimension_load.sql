-- Employee dimension: staff rows that keep every declared limit, city flattened in, keyed by id.
WITH e AS (
  SELECT s.id AS EmployeeID, s.first_name AS FirstName, s.last_name AS LastName,
         s.national_id_number AS NationalIdNumber, s.job_title AS JobTitle,
         s.date_of_birth AS DateOfBirth, s.marital_status AS MaritalStatus, s.gender AS Gender,
         s.hire_date AS HireDate, ci.name AS CityName, ci.region AS Region,
         ci.population AS Population
  FROM staff s LEFT JOIN cities ci ON s.city_id = ci.id
), ok AS (
  SELECT * FROM e
  WHERE FirstName IS NOT NULL AND length(FirstName) <= 100
    AND LastName IS NOT NULL AND length(LastName) <= 100
    AND coalesce(length(NationalIdNumber) <= 15, true) AND coalesce(length(JobTitle) <= 50, true)
    AND coalesce(length(MaritalStatus) <= 1, true) AND coalesce(length(Gender) <= 1, true)
    AND coalesce(length(CityName) <= 100, true) AND coalesce(length(Region) <= 100, true)
    AND coalesce(abs(Population) < 10000000, true)
)
SELECT CAST(row_number() OVER (ORDER BY EmployeeID) AS INTEGER) AS EmployeeKey, EmployeeID,
       FirstName, LastName, NationalIdNumber, JobTitle, DateOfBirth, MaritalStatus, Gender,
       HireDate, CityName, Region, CAST(Population AS DECIMAL(10,3)) AS Population
FROM ok
