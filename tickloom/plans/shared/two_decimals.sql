-- printf rounds the exact value but sends exact ties, the odd eighths, to even.
CASE WHEN isfinite(:value) THEN
    if(:value < 0, '-', '') || printf('%.2f', abs(:value) + if(abs(:value) * 8 % 2 = 1, 0.001, 0))
END
