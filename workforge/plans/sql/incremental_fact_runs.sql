SELECT * FROM fact_final
