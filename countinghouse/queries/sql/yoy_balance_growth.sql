SELECT txn_year, bank,
       this.cents / 100 / nullif(this.balances, 0) AS yearly_balance,
       earlier.cents / 100 / nullif(earlier.balances, 0) AS prev_year_avg_balance,
       sign(rise) * sign(base) * ((20000 * abs(rise) + abs(base)) // nullif(2 * abs(base), 0)) / 100
           AS yoy_avg_balance_growth_pct
FROM (SELECT *, earlier.cents * this.balances AS base, this.cents * earlier.balances - base AS rise
      FROM $kpi_years)
