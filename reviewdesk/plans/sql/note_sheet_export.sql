-- uses: note_search
SELECT * FROM note_search
