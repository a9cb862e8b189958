SELECT *
FROM (VALUES ('1d', 1, NULL), ('5d', 5, NULL), ('1mo', NULL, 1), ('3mo', NULL, 3), ('6mo', NULL, 6),
             ('12mo', NULL, 12), ('1y', NULL, 12), ('5y', NULL, 60), ('max', NULL, NULL))
     AS periods(period, bars, months)
