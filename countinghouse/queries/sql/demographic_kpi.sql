SELECT district_id, district_name, average_salary,
       (sign(sum(age)) * ((2 * abs(sum(age)) + count(age)) // nullif(2 * count(age), 0)))::BIGINT
           AS average_age,
       nullif(count(*) FILTER (sex = 'Male'), 0) AS male_client,
       nullif(count(*) FILTER (sex = 'Female'), 0) AS female_client,
       ((20000 * female_client + male_client) // (2 * male_client)) / 100 AS female_to_male_ratio,
       count(*) AS total_client
FROM $client_age JOIN bank_district ON district_id = district_code
GROUP BY district_id, district_name, average_salary
