-- uses: assessed_direct duplicate_links
SELECT question_uuid FROM assessed_direct
UNION
SELECT dst FROM duplicate_links WHERE src IN (FROM assessed_direct)
