SELECT nullif(count(*) FILTER (sex = 'Male'), 0) AS male_client,
       nullif(count(*) FILTER (sex = 'Female'), 0) AS female_client
FROM bank_client
