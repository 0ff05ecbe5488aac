SELECT txn_year, bank, this.txns::BIGINT AS yearly_trxn, earlier.txns::BIGINT AS prev_year_txn,
       sign(rise) * ((20000 * abs(rise) + earlier.txns) // nullif(2 * earlier.txns, 0)) / 100
           AS yoy_growth_pct
FROM (SELECT *, this.txns - earlier.txns AS rise FROM $kpi_years)
