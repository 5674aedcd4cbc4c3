SELECT *, count(*) AS copies FROM {faults} GROUP BY ALL
