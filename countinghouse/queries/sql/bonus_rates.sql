-- Bonus rates by the mean balance that must be exceeded.
FROM (VALUES (20000, 0.02), (40000, 0.03), (60000, 0.04), (80000, 0.05)) tiers (above, rate)
