-- Courier labels 'Courier <id>'.
SELECT runner_id, 'Courier ' || CAST(runner_id AS VARCHAR) AS label FROM runners
