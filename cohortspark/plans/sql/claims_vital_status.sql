-- Every claim with every registry row of its patient.
-- uses: stacked_claims
SELECT * FROM stacked_claims LEFT JOIN vital ON ben_idt_ano = nir_ano_17
