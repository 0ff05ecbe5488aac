-- The bank assumed for an entry that names none, by corrected year.
FROM (
    VALUES (2017, 'ADB Bank'), (2018, 'Southern Bank'), (2019, 'Northern Bank'),
           (2021, 'DBS Bank'), (2022, 'Sky Bank')
) defaults (year, default_bank)
