WITH known AS {{_current_codes}}, opened AS {{_opened_store}} SELECT * FROM {{_described}}
