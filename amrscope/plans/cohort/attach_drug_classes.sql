-- Tests with their drug class, exact drug name, whole-row distinct.
SELECT DISTINCT a.*, d.antibiotic_class
FROM ast_records a
JOIN drug_classes d ON a.antibiotic = d.antibiotic
