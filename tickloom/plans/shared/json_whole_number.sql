trunc({{json_decimal: :value}})::BIGINT
