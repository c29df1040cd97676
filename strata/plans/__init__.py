"""Jobs: silver cleansing and history, gold star schema and reports, audits and warehouse runs."""
