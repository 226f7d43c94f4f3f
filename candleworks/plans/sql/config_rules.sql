FROM {{configured_rules}}
