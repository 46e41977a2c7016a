-- The ICD-10 codes, without dot, of each cancer type.
SELECT unnest(regexp_extract_all(codes, '\S+')) AS code, cancer
FROM (VALUES
    ('lymphome', 'C810 C811 C819 C820 C821 C822 C823 C824 C825 C827 C829 C830 C831 C833 C835 C837 C838
                  C839 C840 C841 C842 C843 C844 C845 C846 C847 C848 C849 C851 C852 C857 C859 C880 C884'),
    ('lal', 'C910 C911 C920'),
    ('myelome', 'C900 C901 C902')
) AS lists(cancer, codes)
