SELECT uuid, TRY_CAST(messages AS JSON) ->> '$[0].text' AS note FROM cms_question
