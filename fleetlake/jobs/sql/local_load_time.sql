-- Registration wall clock and the instant it denotes in Sao Paulo.
SELECT id, dt_processamento AS local, timezone('America/Sao_Paulo', dt_processamento) AS utc_instant FROM file_registry
