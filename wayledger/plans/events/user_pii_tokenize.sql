SELECT
    user_id,
    company_id,
    sha256('example-salt' || full_name) AS full_name_token,
    sha256('example-salt' || email) AS email_token,
    sha256('example-salt' || phone) AS phone_token,
    '{' || concat_ws(
        ',',
        '"full_name":"' || full_name_token || '"',
        '"email":"' || email_token || '"',
        '"phone":"' || phone_token || '"'
    ) || '}' AS payload
FROM app_users
