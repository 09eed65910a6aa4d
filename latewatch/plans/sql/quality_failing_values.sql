-- Every value that breaks a check.
SELECT * EXCLUDE is_broken FROM ${checked_values} WHERE is_broken
