-- Each counted statement's unrounded share of its pool's bill.
SELECT * EXCLUDE (execution_status, statement_text) FROM statement_costs
