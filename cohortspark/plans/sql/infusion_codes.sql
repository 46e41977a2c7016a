-- The procedure rows that code the infusion.
SELECT * FROM procedure_occurrence WHERE procedure_source_value = 'ZCTF901'
