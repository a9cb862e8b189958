CASE WHEN {{json_decimal: :value}} % 1 = 0 AND {{json_decimal: :value}} BETWEEN -62135596800 AND 253402300799
     THEN make_timestamp({{json_whole_number: :value}} * 1000000) END
