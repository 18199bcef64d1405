SELECT CASE WHEN COLUMNS(*) NOT IN ${missing_tokens} THEN COLUMNS(*) END FROM bronze_social_housing
